"""Message-log jobs: decoding, rejects, health, polling, lateness and replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.operators import messages as MS
from textflow.plans.sql_common import MESSAGES
from textflow.session import new_run_dir
from textflow.sources.store import Store
from textflow.sources.tables import changed_since, load

LAST_CHECK = dt.datetime(2026, 3, 20, 0, 0, 0)
MENTION_KEYS = ("docID", "entity", "category")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "topic_records")


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with typed fields by topic and a readable flag."""
    return MS.decode_messages(_records(spark, tables_dir))


def split_rejects_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Mention messages split into accepted ones and rejects; new rejects are written aside."""
    split = MS.split_rejects(_records(spark, tables_dir).where(F.col("topic") == "ner-finished"), MENTION_KEYS)
    with Store(spark, store or new_run_dir(spark, "rejects")).run() as run:
        run.append("rejects", MS.reject_rows(split, "split_rejects"), ["topic", "partition", "offset"])
    return split.select("partition", "offset", "accepted", "reason", "raw")


def message_reject_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and failure reason."""
    return MS.reject_report(_records(spark, tables_dir))


def changed_since_job(spark: SparkSession, tables_dir: str, last_check: dt.datetime = LAST_CHECK) -> DataFrame:
    """Records strictly newer than the last check, with the next check mark."""
    rows = _records(spark, tables_dir).select("topic", "partition", "offset", "ts")
    return changed_since(rows, "ts", last_check)


def late_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived out of time order within their log partition."""
    return MS.late_records(_records(spark, tables_dir))


def _field(key: str, topic: str) -> str:
    return f"CASE WHEN topic = '{topic}' AND json_type(v, '$.{key}') = 'VARCHAR' THEN json_extract_string(v, '$.{key}') END"


DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", ts, is_obj AS parsed,
  coalesce({_field('docId', 'new-document')}, {_field('docID', 'ner-finished')}) AS doc_id,
  {_field('filename', 'new-document')} AS filename,
  {_field('entity', 'ner-finished')} AS entity,
  {_field('category', 'ner-finished')} AS category,
  {_field('id', 'sentiment-ready')} AS article_id,
  {_field('content', 'sentiment-ready')} AS content
FROM {MESSAGES}
"""

SPLIT_REJECTS_SQL = f"""
SELECT "partition", "offset", reason IS NULL AS accepted, reason, raw FROM (
  SELECT *, CASE WHEN NOT is_obj THEN 'unreadable'
    WHEN coalesce(json_type(v, '$.docID'), '') <> 'VARCHAR' OR coalesce(json_type(v, '$.entity'), '') <> 'VARCHAR'
      OR coalesce(json_type(v, '$.category'), '') <> 'VARCHAR' THEN 'missing field' END AS reason
  FROM {MESSAGES} WHERE topic = 'ner-finished')
"""

MESSAGE_REJECT_REPORT_SQL = f"""
SELECT topic, reason, count(*) AS n_records FROM (
  SELECT topic, CASE WHEN value IS NULL THEN 'null value' WHEN NOT is_obj THEN 'not json'
    WHEN topic = 'new-document' AND (coalesce(json_type(v, '$.docId'), '') <> 'VARCHAR' OR coalesce(json_type(v, '$.filename'), '') <> 'VARCHAR') THEN 'missing field'
    WHEN topic = 'ner-finished' AND (coalesce(json_type(v, '$.docID'), '') <> 'VARCHAR' OR coalesce(json_type(v, '$.entity'), '') <> 'VARCHAR'
      OR coalesce(json_type(v, '$.category'), '') <> 'VARCHAR') THEN 'missing field'
    WHEN topic = 'sentiment-ready' AND coalesce(json_type(v, '$.id'), '') <> 'VARCHAR' THEN 'missing field'
    ELSE 'ok' END AS reason
  FROM {MESSAGES}) GROUP BY topic, reason
"""

CHANGED_SINCE_SQL = """
WITH r AS (SELECT topic, "partition", "offset", ts FROM topic_records WHERE ts > TIMESTAMP '2026-03-20 00:00:00')
SELECT r.*, (SELECT max(ts) FROM r) AS next_mark FROM r
"""

LATE_MESSAGES_SQL = """
WITH q AS (
  SELECT topic, "partition", "offset", ts,
    max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM topic_records)
SELECT topic, "partition", "offset", ts, prev_max, (epoch_us(prev_max) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM q WHERE ts < prev_max
"""
