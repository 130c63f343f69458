"""Message-log operators: decode, validate, reject, de-duplicate, find late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.functions.messages import read_fields, value_text
from textflow.schemas import TOPIC_FIELDS

UNREADABLE = "unreadable"
MISSING_FIELD = "missing field"

# Records per block of offsets when a log partition's running maximum is computed
# in parallel pieces.
OFFSET_BLOCK = 1 << 20


def decode_messages(records: DataFrame) -> DataFrame:
    """Typed fields of every record by its topic's schema; ``parsed`` marks readable ones."""
    keys = ["docId", "docID", "filename", "entity", "category", "id", "content"]

    def field(topic: str, key: str) -> Column:
        return F.when(F.col("topic") == topic, F.col("_read.fields")[keys.index(key)])

    return read_fields(records, keys).select(
        "topic", "partition", "offset", "ts",
        F.col("_read.readable").alias("parsed"),
        F.coalesce(field("new-document", "docId"), field("ner-finished", "docID")).alias("doc_id"),
        field("new-document", "filename").alias("filename"),
        field("ner-finished", "entity").alias("entity"),
        field("ner-finished", "category").alias("category"),
        field("sentiment-ready", "id").alias("article_id"),
        field("sentiment-ready", "content").alias("content"),
    )


def _complete(keys: list[str], required) -> Column:
    """Whether all required keys of a record read with ``keys`` hold strings."""
    found = F.col("_read.readable")
    for key in required:
        found = found & F.col("_read.fields")[keys.index(key)].isNotNull()
    return found


def with_fields(records: DataFrame, keys, valid_keys=None) -> DataFrame:
    """Records with ``keys`` decoded as string columns and ``valid``: required keys present.

    ``valid_keys`` (default: all of ``keys``) must each hold a non-null JSON string.
    """
    required = list(valid_keys if valid_keys is not None else keys)
    every = list(dict.fromkeys([*keys, *required]))
    return read_fields(records, every).select(
        *records.columns, *[F.col("_read.fields")[every.index(key)].alias(key) for key in keys],
        _complete(every, required).alias("valid"))


def valid_mentions(records: DataFrame) -> DataFrame:
    """Entity mention messages with docID, entity and category all strings.

    Columns: partition, offset, ts, doc_id, entity, category.
    """
    rows = with_fields(records.where(F.col("topic") == "ner-finished"), TOPIC_FIELDS["ner-finished"])
    return rows.where("valid").select(
        "partition", "offset", "ts",
        F.col("docID").alias("doc_id"), "entity", "category",
    )


def split_rejects(records: DataFrame, required) -> DataFrame:
    """Every record with ``accepted``, its ``reason`` and the raw text of its value."""
    keys = list(required)
    return read_fields(records, keys).select(
        "topic", "partition", "offset", "ts", "value",
        F.when(~F.col("_read.readable"), F.lit(UNREADABLE)).when(~_complete(keys, keys), F.lit(MISSING_FIELD)).alias("reason"),
        value_text(F.col("value")).alias("raw"),
    ).withColumn("accepted", F.col("reason").isNull())


def reject_rows(split: DataFrame, stage: str) -> DataFrame:
    """The rejects table rows: stage, raw value and error."""
    return split.where(~F.col("accepted")).select(
        F.lit(stage).alias("stage"), F.col("raw"), F.col("reason").alias("error"),
        "topic", "partition", "offset",
    )


def health_reasons(records: DataFrame) -> DataFrame:
    """Per record: 'null value', 'not json', 'missing field' or 'ok', by its topic's keys."""
    required = {"new-document": ("docId", "filename"), "ner-finished": ("docID", "entity", "category"), "sentiment-ready": ("id",)}
    keys = [key for own in required.values() for key in own]
    missing = F.lit(False)
    for topic, own in required.items():
        missing = missing | ((F.col("topic") == topic) & ~_complete(keys, own))
    return read_fields(records, keys).select(
        "topic", "partition", "offset",
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("_read.readable"), F.lit("not json"))
        .when(missing, F.lit(MISSING_FIELD))
        .otherwise(F.lit("ok")).alias("reason"),
    )


def reject_report(records: DataFrame) -> DataFrame:
    """Count of records per topic and reason."""
    return health_reasons(records).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose ts is below the largest ts of earlier offsets in their log partition.

    A running maximum over one window per log partition would put a hot partition in
    one task. Instead offsets are cut into fixed blocks: each block's maximum is a
    small aggregate, the maximum of all earlier blocks comes from a window over those
    few rows, and the running maximum inside a block is a window per block.
    """
    rows = records.select("topic", "partition", "offset", "ts").withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block))
    )
    blocks = rows.groupBy("topic", "partition", "_blk").agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("topic", "partition", "_blk", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.max("ts").over(inside))
    joined = local.join(carry, ["topic", "partition", "_blk"], "left")
    prev_max = F.greatest("_local", "_carry")
    return (
        joined.withColumn("prev_max", prev_max)
        .where(F.col("ts") < F.col("prev_max"))
        .select(
            "topic", "partition", "offset", "ts", "prev_max",
            (F.col("prev_max") - F.col("ts")).cast("interval second").cast("decimal(18,6)").cast("double")
            .alias("lag_seconds"),
        )
    )
