"""Jobs over the block store: units, pending work, flags, conforming and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.operators import blocks as B
from textflow.operators import layout as L
from textflow.operators import sketches
from textflow.operators.messages import with_fields
from textflow.functions.text import terms
from textflow.plans.sql_common import MESSAGES
from textflow.schemas import BLOCKS
from textflow.session import new_run_dir
from textflow.sources.tables import append_table, load, load_table, read_table


def block_text_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored block as the unit extraction consumes: doc, block, position, text."""
    return B.text_units(load(spark, tables_dir, "doc_blocks"))


def pending_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks whose flag says false: the next entity run's work list."""
    return B.pending(load(spark, tables_dir, "doc_blocks")).select("block_id", "doc_id", "text")


def pending_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: blocks pending, done and never flagged."""
    return B.pending_backlog(load(spark, tables_dir, "doc_blocks"))


def conform_blocks_job(spark: SparkSession, tables_dir: str, target: str | None = None, reset: bool = False) -> DataFrame:
    """Load the raw dump into the declared block schema, creating the table if absent."""
    target = target or f"{new_run_dir(spark, 'blocks')}/blocks"
    return load_table(B.conform_blocks(load(spark, tables_dir, "doc_blocks")), target, BLOCKS, ["block_id"], reset=reset)


def mark_processed_job(spark: SparkSession, tables_dir: str, processed_location: str | None = None) -> DataFrame:
    """Flag every pending block as processed in an append-only table, then report flags.

    The run writes the ids it read under its run id; a second run finds nothing
    pending, because the ids are anti-joined away.
    """
    blocks = load(spark, tables_dir, "doc_blocks")
    location = processed_location or f"{new_run_dir(spark, 'processed')}/processed"
    earlier = B.processed_ids(spark, location)
    run_id = (earlier.agg(F.max("batch_id")).first()[0] or 0) + 1
    snapshot = B.still_pending(blocks, earlier).select("block_id", F.lit(run_id).cast("bigint").alias("batch_id"))
    append_table(snapshot, location, batch_id=run_id)
    return B.flags_after(blocks, B.processed_ids(spark, location))


def document_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole text of every stored document, in reading order."""
    return B.document_texts(load(spark, tables_dir, "doc_blocks"))


def blocks_for_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and box of every block of the documents announced in new-document messages."""
    msgs = with_fields(load(spark, tables_dir, "topic_records").where(F.col("topic") == "new-document"), ["docId"])
    wanted = msgs.where("valid").select(F.col("docId").alias("doc_id")).distinct()
    return B.blocks_for(load(spark, tables_dir, "doc_blocks"), wanted)


def table_count_after_load_job(spark: SparkSession, tables_dir: str, store_delta: str | None = None) -> DataFrame:
    """Append the confident layout regions as blocks, then count the whole block store.

    The store is the stored dump plus an append-only folder of loaded blocks; the
    count reads both, so it covers the whole table, not only the new rows.
    """
    base_location = f"{tables_dir.rstrip('/')}/doc_blocks.parquet"
    delta = store_delta or f"{new_run_dir(spark, 'block-store')}/appended"
    base = read_table(spark, base_location)
    new_blocks = L.store_rows(L.to_blocks(load(spark, tables_dir, "layout_regions")))
    load_table(new_blocks, delta, base.schema, ["block_id"])
    store = read_table(spark, base_location).unionByName(read_table(spark, delta).select(*base.columns))
    n_before = base.agg(F.count(F.lit(1)).alias("n_before"))
    n_loaded = read_table(spark, delta).agg(F.count(F.lit(1)).alias("n_loaded"))
    n_after = store.agg(F.count(F.lit(1)).alias("n_after"))
    return n_before.crossJoin(n_loaded).crossJoin(n_after)


def block_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of block text length per block type."""
    blocks = B.distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "type", "text"))
    lengths = blocks.where(F.col("text").isNotNull()).select("type", F.length("text").alias("len"))
    return sketches.length_quantiles(lengths, "type", "len")


def approx_frequent_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms making up at least 1% of all term occurrences in block text."""
    blocks = B.distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "text"))
    all_terms = blocks.select(F.explode(terms(F.col("text"))).alias("term"))
    return sketches.heavy_hitters(all_terms, "term", support=0.01)


_DISTINCT_BLOCKS = "(SELECT DISTINCT * FROM doc_blocks)"

BLOCK_TEXT_UNITS_SQL = f"""
SELECT doc_id, block_id, page_no, block_no, text FROM {_DISTINCT_BLOCKS}
"""

PENDING_BLOCKS_SQL = rf"""
SELECT block_id, doc_id, text FROM {_DISTINCT_BLOCKS}
WHERE lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) = 'false'
"""

PENDING_BACKLOG_SQL = rf"""
WITH b AS (SELECT block_id, doc_id, lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) AS f FROM {_DISTINCT_BLOCKS})
SELECT doc_id, count(*) AS n_blocks,
  count(*) FILTER (WHERE f = 'false') AS n_pending,
  count(*) FILTER (WHERE f = 'true') AS n_done,
  count(*) FILTER (WHERE f IS NULL OR f NOT IN ('false', 'true')) AS n_unflagged,
  count(*) FILTER (WHERE f = 'false') / count(*) AS pending_share
FROM b GROUP BY doc_id
"""

CONFORM_BLOCKS_SQL = rf"""
SELECT block_id, doc_id, page_no, block_no, bbox, text, type, score,
  CASE lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN true WHEN 'false' THEN false END AS processed
FROM {_DISTINCT_BLOCKS}
"""

MARK_PROCESSED_SQL = rf"""
WITH b AS (SELECT block_id, lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) AS f FROM {_DISTINCT_BLOCKS})
SELECT block_id, CASE WHEN f IN ('true', 'false') THEN true END AS processed, coalesce(f = 'false', false) AS was_pending
FROM b
"""

BLOCKS_FOR_DOCUMENTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT json_extract_string(v, '$.docId') AS doc_id FROM {MESSAGES}
  WHERE topic = 'new-document' AND is_obj AND json_type(v, '$.docId') = 'VARCHAR'
)
SELECT doc_id, block_id, page_no, block_no, bbox.x1 AS x1, bbox.y1 AS y1, bbox.x2 AS x2, bbox.y2 AS y2, type, text
FROM {_DISTINCT_BLOCKS} WHERE doc_id IN (SELECT doc_id FROM m)
"""

TABLE_COUNT_AFTER_LOAD_SQL = """
SELECT (SELECT count(*) FROM doc_blocks) AS n_before,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM layout_regions) WHERE score > 0.5 AND class_id BETWEEN 0 AND 4) AS n_loaded,
  (SELECT count(*) FROM doc_blocks)
  + (SELECT count(*) FROM (SELECT DISTINCT * FROM layout_regions) WHERE score > 0.5 AND class_id BETWEEN 0 AND 4) AS n_after
"""

DOCUMENT_TEXTS_SQL = f"""
SELECT doc_id, coalesce(string_agg(text, chr(10) ORDER BY page_no, block_no, block_id), '') AS text,
  count(DISTINCT page_no) AS n_pages, count(*) AS n_blocks
FROM {_DISTINCT_BLOCKS} GROUP BY doc_id
"""
