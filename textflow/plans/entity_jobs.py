"""Entity jobs: rule and gazetteer mentions, nesting, SQL extraction and incremental runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object
from textflow.functions.text import normalize_entity
from textflow.operators import blocks as B
from textflow.operators import entities as E
from textflow.plans.sql_common import DISTINCT_BLOCKS
from textflow.session import finished_batches, new_run_dir, path_exists
from textflow.sources.tables import append_table, load
from textflow.sources.topics import to_records, write_topic

KEYS = ["block_id", "doc_id"]


def _units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "doc_id", "text"))


def rule_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NAME and CARDINAL mentions of every block, one row per match with its offset."""
    return E.rule_mentions(_units(spark, tables_dir), "text", KEYS).select(
        "block_id", "doc_id", "category", "start", "entity"
    )


def gazetteer_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a gazetteer name in every block."""
    return E.gazetteer_mentions(_units(spark, tables_dir), "text", KEYS, load(spark, tables_dir, "gazetteer"))


def wrapped_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names broken across lines, raw and with the newline turned into a comma."""
    return E.wrapped_names(_units(spark, tables_dir), "text", ["block_id"])


def nest_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block with its ordered list of gazetteer entities, empty when none."""
    units = _units(spark, tables_dir)
    mentions = E.gazetteer_mentions(units, "text", KEYS, load(spark, tables_dir, "gazetteer"))
    return E.nest_mentions(units, mentions)


def sql_tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule extraction called through the registered SQL function."""
    name = E.register_tokenize(spark)
    return _units(spark, tables_dir).select("block_id", F.call_function(name, F.col("text")).alias("ents"))


def encode_mention_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule mention as a ner-finished JSON message value."""
    mentions = E.rule_mentions(_units(spark, tables_dir), "text", KEYS)
    return mentions.select(
        "block_id", "start", "category",
        encode_object(docID=F.col("doc_id"), entity=F.col("entity"), category=F.col("category")).alias("value"),
    )


def run_entities(
    spark: SparkSession,
    blocks: DataFrame,
    store: str,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """One incremental entity run over the pending blocks; returns its mentions.

    Steps, each recoverable:
      1. Fix the snapshot: write the pending blocks (id, document, text) under a new
         run id. An earlier run whose snapshot exists but whose flags do not is redone
         from its own snapshot, giving the same messages and flags.
      2. Extract mentions from the snapshot and publish them as ner-finished messages,
         into the run's own folder (a retry replaces it).
      3. Append the snapshot's block ids to the processed table, last.
    Blocks added after step 1 stay pending. Nothing pending means no new run.
    """
    processed_loc = f"{store}/processed"
    snapshots = f"{store}/snapshots"
    processed = B.processed_ids(spark, processed_loc)
    done, taken = finished_batches(spark, processed_loc), finished_batches(spark, snapshots)
    unfinished = sorted(taken - done)
    if unfinished:
        run_id = unfinished[0]
    else:
        run_id = max(taken | done | {0}) + 1
        pending = B.still_pending(blocks, processed).select("block_id", "doc_id", "text")
        if pending.isEmpty():
            return extract(pending).limit(0)
        append_table(pending, snapshots, batch_id=run_id)
    snapshot = spark.read.parquet(f"{snapshots}/batch_id={run_id}")
    append_table(extract(snapshot), f"{store}/mentions", batch_id=run_id)
    mentions = spark.read.parquet(f"{store}/mentions/batch_id={run_id}")
    messages = to_records(
        mentions.select(encode_object(docID=F.col("doc_id"), entity=F.col("entity"), category=F.col("category")).alias("value")),
        "ner-finished",
    )
    write_topic(messages, f"{store}/topics", batch_id=run_id)
    append_table(snapshot.select("block_id", F.lit(run_id).cast("bigint").alias("batch_id")), processed_loc, batch_id=run_id)
    return mentions


def gazetteer_extractor(gazetteer: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Gazetteer mentions of a snapshot, entity newlines turned into commas."""

    def extract(snapshot: DataFrame) -> DataFrame:
        found = E.gazetteer_mentions(snapshot, "text", KEYS, gazetteer)
        return found.select("block_id", "doc_id", "start", normalize_entity(F.col("entity")).alias("entity"), "category")

    return extract


def entity_batch_run_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Incremental gazetteer run over pending blocks: publish mentions, then flag blocks."""
    store = store or new_run_dir(spark, "entity-run")
    blocks = load(spark, tables_dir, "doc_blocks")
    return run_entities(spark, blocks, store, gazetteer_extractor(load(spark, tables_dir, "gazetteer")))


def published_mentions(spark: SparkSession, store: str) -> DataFrame:
    """The ner-finished messages the runs in ``store`` published."""
    loc = f"{store}/topics"
    if not path_exists(spark, loc):
        return spark.createDataFrame([], "topic string, key binary, value binary")
    return spark.read.parquet(loc)


_NAME = r"\p{Lu}\p{Ll}{2,}(?: \p{Lu}\p{Ll}{2,}){0,4}"
_WRAPPED = r"\p{Lu}\p{Ll}{2,}(?:[ \n]\p{Lu}\p{Ll}{2,}){1,4}"


def _spans_sql(pattern: str, category_sql: str) -> str:
    return rf"""SELECT block_id, doc_id, {category_sql} AS category,
    regexp_extract_all(text, '{pattern}') AS ms, string_split_regex(text, '{pattern}') AS ps
  FROM (SELECT DISTINCT block_id, doc_id, text FROM doc_blocks WHERE text IS NOT NULL AND text <> '')"""


_START = "CAST(list_sum(list_transform(ps[1:i], lambda x: length(x))) + coalesce(list_sum(list_transform(ms[1:i-1], lambda x: length(x))), 0) AS INTEGER)"

RULE_ENTITIES_SQL = rf"""
WITH r AS ({_spans_sql(_NAME, "'NAME'")} UNION ALL {_spans_sql('[0-9]+', "'CARDINAL'")}),
e AS (SELECT *, unnest(range(1, len(ms) + 1)) AS i FROM r)
SELECT block_id, doc_id, category, {_START} AS start, ms[i] AS entity FROM e
"""

WRAPPED_NAMES_SQL = rf"""
WITH r AS ({_spans_sql(_WRAPPED, "'W'")}),
e AS (SELECT *, unnest(range(1, len(ms) + 1)) AS i FROM r)
SELECT block_id, {_START} AS start, ms[i] AS raw, replace(ms[i], chr(10), ',') AS entity
FROM e WHERE contains(ms[i], chr(10))
"""


def gazetteer_sql(blocks_sql: str) -> str:
    # Brute force: every position of every block whose text contains the name.
    return rf"""(WITH b AS (SELECT DISTINCT block_id, doc_id, text FROM {blocks_sql} WHERE text IS NOT NULL AND text <> ''),
  g AS (SELECT DISTINCT name, category FROM gazetteer),
  pairs AS (SELECT b.block_id, b.doc_id, b.text, g.name, g.category FROM b JOIN g ON contains(b.text, g.name)),
  pos AS (SELECT *, unnest(range(1, length(text) - length(name) + 2)) AS p FROM pairs)
  SELECT block_id, doc_id, CAST(p - 1 AS INTEGER) AS start, name AS entity, category FROM pos
  WHERE substring(text, p, length(name)) = name
    AND (p = 1 OR NOT regexp_matches(substring(text, p - 1, 1), '^[\p{{L}}\p{{N}}]$'))
    AND (p + length(name) > length(text) OR NOT regexp_matches(substring(text, p + length(name), 1), '^[\p{{L}}\p{{N}}]$')))"""


GAZETTEER_ENTITIES_SQL = f"SELECT * FROM {gazetteer_sql('doc_blocks')}"

NEST_ENTITIES_SQL = f"""
WITH m AS {gazetteer_sql('doc_blocks')}
SELECT b.block_id, coalesce(n.ner, []) AS ner
FROM (SELECT DISTINCT block_id FROM doc_blocks) b
LEFT JOIN (SELECT block_id, list(struct_pack(entity := entity, category := category)
                                 ORDER BY start, length(entity) DESC, category) AS ner
           FROM m GROUP BY block_id) n ON b.block_id = n.block_id
"""

SQL_TOKENIZE_SQL = rf"""
SELECT block_id, coalesce(list_concat(
    list_transform(regexp_extract_all(text, '{_NAME}'), lambda m: struct_pack(entity := m, category := 'NAME')),
    list_transform(regexp_extract_all(text, '[0-9]+'), lambda m: struct_pack(entity := m, category := 'CARDINAL'))), []) AS ents
FROM {DISTINCT_BLOCKS}
"""

ENTITY_BATCH_RUN_SQL = rf"""
WITH pend AS (SELECT * FROM doc_blocks WHERE lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) = 'false'),
m AS {gazetteer_sql('pend')}
SELECT block_id, doc_id, start, replace(entity, chr(10), ',') AS entity, category FROM m
"""
