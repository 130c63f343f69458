"""Upload jobs: validation, names, routing, ids, duplicates, volume, matching, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.filenames import safe_name
from textflow.functions.messages import encode_object
from textflow.operators import layout as L
from textflow.operators import uploads as U
from textflow.operators.messages import with_fields
from textflow.plans.sql_common import MESSAGES
from textflow.session import new_run_dir
from textflow.sources.store import Store
from textflow.sources.tables import load
from textflow.sources.topics import to_records


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "uploads")


def validate_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's suffix and rejection message."""
    return U.validate(_uploads(spark, tables_dir))


def clean_filenames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe ASCII storage name of every named upload."""
    u = _uploads(spark, tables_dir).where(F.col("filename").isNotNull())
    return u.select("doc_id", safe_name(F.col("filename")).alias("stored_name"))


def route_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renderer kind of every upload."""
    return U.route(_uploads(spark, tables_dir))


def stable_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic content id of every upload and how many uploads share it."""
    return U.with_content_ids(_uploads(spark, tables_dir))


def duplicate_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of re-uploads of the same name and bytes."""
    return U.duplicate_groups(_uploads(spark, tables_dir))


def daily_upload_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and bytes per day and kind."""
    return U.daily_volume(_uploads(spark, tables_dir))


def ingest_uploads_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validate every upload, store accepted files and announce them; keep rejects.

    Accepted files are rows of the ``files`` table with their id and stored name, so equal
    names never overwrite each other. Each is announced as a new-document message, and
    rejected uploads are kept with their error. Uploads of earlier runs are left out.
    """
    rows = U.ingest(_uploads(spark, tables_dir))
    with Store(spark, store or new_run_dir(spark, "ingest")).run() as run:
        files = run.append("files", rows.where("accepted").select("doc_id", "stored_name", "kind", "content", "uploaded_at"), ["doc_id"])
        run.publish(to_records(files.select(
            encode_object(filename=F.col("stored_name"), docId=F.col("doc_id")).alias("value")), "new-document"))
        run.append("rejected", rows.where(~F.col("accepted")).select("doc_id", "filename", "error", "uploaded_at"), ["doc_id"])
    return rows.select("doc_id", "accepted", "error", "kind", "stored_name")


def attach_upload_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new-document message, the stored upload it names."""
    records = load(spark, tables_dir, "topic_records").where(F.col("topic") == "new-document")
    msgs = with_fields(records, ["filename", "docId"], ["filename"]).where("valid").select(
        "partition", "offset", "filename", F.col("docId").alias("msg_doc_id")
    )
    return U.attach_files(msgs, _uploads(spark, tables_dir))


def ingest_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One completion receipt per accepted upload, with its confident blocks."""
    return L.receipts(U.accepted(_uploads(spark, tables_dir)), load(spark, tables_dir, "layout_regions"))


_SUFFIX = "CASE WHEN contains(filename, '.') THEN lower(string_split(filename, '.')[-1]) END"
_ERROR = f"""CASE WHEN filename IS NULL OR filename = '' THEN 'No file present'
  WHEN coalesce({_SUFFIX} NOT IN ('pdf', 'jpeg', 'png'), true) THEN 'Incorrect file type' END"""
_KIND = f"CASE {_SUFFIX} WHEN 'pdf' THEN 'pdf' WHEN 'png' THEN 'image' WHEN 'jpeg' THEN 'image' END"

VALIDATE_UPLOADS_SQL = f"SELECT doc_id, {_SUFFIX} AS suffix, {_ERROR} AS error FROM uploads"

ROUTE_UPLOADS_SQL = f"SELECT doc_id, coalesce({_KIND}, 'unsupported') AS kind FROM uploads"

DAILY_UPLOAD_VOLUME_SQL = f"""
SELECT CAST(uploaded_at AS DATE) AS day, coalesce({_KIND}, 'rejected') AS kind, count(*) AS n_uploads,
  CAST(sum(coalesce(octet_length(content), 0)) AS BIGINT) AS n_bytes
FROM uploads GROUP BY 1, 2
"""

DUPLICATE_UPLOADS_SQL = """
SELECT arg_min(doc_id, (uploaded_at, doc_id)) AS first_doc_id, count(*) AS n_copies,
  list(doc_id ORDER BY doc_id) AS doc_ids, CAST(max(octet_length(content)) AS BIGINT) AS n_bytes
FROM uploads WHERE content IS NOT NULL
GROUP BY filename, content HAVING count(*) >= 2
"""

INGEST_RECEIPTS_SQL = f"""
WITH a AS (SELECT doc_id FROM uploads WHERE ({_ERROR}) IS NULL),
r AS (SELECT doc_id, count(*) AS n_blocks, count(DISTINCT page_no) AS n_pages, max(page_no) AS last_page
      FROM (SELECT DISTINCT * FROM layout_regions) WHERE score > 0.5 AND class_id BETWEEN 0 AND 4 GROUP BY doc_id)
SELECT a.doc_id, coalesce(r.n_blocks, 0) AS n_blocks, coalesce(r.n_pages, 0) AS n_pages, CAST(r.last_page AS INTEGER) AS last_page
FROM a LEFT JOIN r ON a.doc_id = r.doc_id
"""

ATTACH_UPLOAD_FILES_SQL = f"""
WITH m AS (SELECT "partition", "offset", json_extract_string(v, '$.filename') AS filename,
             CASE WHEN json_type(v, '$.docId') = 'VARCHAR' THEN json_extract_string(v, '$.docId') END AS msg_doc_id
           FROM {MESSAGES} WHERE topic = 'new-document' AND is_obj AND json_type(v, '$.filename') = 'VARCHAR'),
u AS (SELECT filename, count(*) AS matches, min(doc_id) AS d FROM uploads WHERE filename IS NOT NULL GROUP BY filename)
SELECT m."partition", m."offset", m.filename, m.msg_doc_id, coalesce(u.matches, 0) AS matches,
  CASE WHEN coalesce(u.matches, 0) = 1 THEN 'found' WHEN coalesce(u.matches, 0) = 0 THEN 'missing' ELSE 'ambiguous' END AS status,
  CASE WHEN u.matches = 1 THEN u.d END AS match_doc_id
FROM m LEFT JOIN u ON m.filename = u.filename
"""
