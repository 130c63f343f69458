"""The block store: one row per OCR text block, with an entity-processed flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.operators.common import flag_text


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per ``block_id``; repeated rows of the dump are exact copies.

    The shuffle is hash-partitioned on ``block_id``, which later per-block windows and
    aggregations reuse without another exchange.
    """
    return blocks.dropDuplicates(["block_id"])


def processed_flag(blocks: DataFrame) -> DataFrame:
    """Replace the stored text flag with a boolean: 'true', 'false', else null."""
    flag = flag_text(F.col("processed"))
    typed = F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False))
    return blocks.withColumn("processed", typed)


def conform_blocks(blocks: DataFrame) -> DataFrame:
    """The declared block schema: one row per block id, typed flag, other fields as stored."""
    return processed_flag(distinct_blocks(blocks)).select(
        "block_id", "doc_id", "page_no", "block_no", "bbox", "text", "type", "score", "processed"
    )


def is_pending(col=None):
    """A stored flag that says false, after trimming and lower-casing; null is not pending."""
    return F.coalesce(flag_text(col if col is not None else F.col("processed")) == "false", F.lit(False))


def pending(blocks: DataFrame) -> DataFrame:
    """Blocks whose flag says false: the work list of the next entity run."""
    return distinct_blocks(blocks.where(is_pending()))


def text_units(blocks: DataFrame) -> DataFrame:
    """The unit extraction jobs consume: document, block, position and text."""
    return distinct_blocks(blocks).select(
        F.col("doc_id").cast("string").alias("doc_id"), "block_id", "page_no", "block_no", "text"
    )


def pending_backlog(blocks: DataFrame) -> DataFrame:
    """Per document: blocks pending, done and never flagged, and the pending share.

    The aggregation is partial per task before the shuffle on ``doc_id``, so a document
    holding a tenth of all blocks still sends one row per task.
    """
    flag = flag_text(F.col("processed"))
    return (
        distinct_blocks(blocks.select("block_id", "doc_id", "processed"))
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.count(F.when(flag == "false", 1)).alias("n_pending"),
            F.count(F.when(flag == "true", 1)).alias("n_done"),
        )
        .withColumn("n_unflagged", F.col("n_blocks") - F.col("n_pending") - F.col("n_done"))
        .withColumn("pending_share", F.col("n_pending") / F.col("n_blocks"))
    )


def blocks_for(blocks: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Text and flat box of every block of the given documents.

    The semi-join runs before the de-duplication, so only the requested blocks are
    shuffled by ``block_id``.
    """
    wanted = blocks.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    return (
        distinct_blocks(wanted)
        .select("doc_id", "block_id", "page_no", "block_no", "bbox.x1", "bbox.y1", "bbox.x2", "bbox.y2", "type", "text")
    )


def processed_ids(spark, location: str) -> DataFrame:
    """The append-only table of flagged blocks: block_id and the run that flagged it."""
    from textflow.session import path_exists

    if not path_exists(spark, location):
        return spark.createDataFrame([], "block_id string, batch_id bigint")
    return spark.read.schema("block_id string, batch_id bigint").parquet(location)


def still_pending(blocks: DataFrame, processed: DataFrame) -> DataFrame:
    """Pending blocks not yet flagged by an earlier run (an anti-join on block_id)."""
    return pending(blocks).join(processed.select("block_id"), "block_id", "left_anti")


def flags_after(blocks: DataFrame, processed: DataFrame) -> DataFrame:
    """Every block's flag once the runs in ``processed`` are applied, and whether it was pending.

    A block flagged by a run is true; a stored 'true' stays true; a block never read
    keeps a null flag. Other block fields are not touched.
    """
    flag = flag_text(F.col("processed"))
    done = processed.select("block_id").distinct().withColumn("_run", F.lit(True))
    rows = distinct_blocks(blocks.select("block_id", "processed")).join(done, "block_id", "left")
    return rows.select(
        "block_id",
        F.when(F.col("_run") | (flag == "true"), F.lit(True))
        .when(flag == "false", F.lit(False)).alias("processed"),
        F.coalesce(flag == "false", F.lit(False)).alias("was_pending"),
    )


def document_texts(blocks: DataFrame) -> DataFrame:
    """Each document's text: its blocks in reading order, with a line break between them.

    Blocks without text (null) are left out with their line break; empty ones are kept. Blocks
    are put together by page and pages by document, so a task sorts one page's blocks, or the
    finished pages of one document, but never all blocks of a large document.
    """
    def joined(parts: str, *order: str) -> Column:
        rows = F.array_sort(F.collect_list(F.struct(*order, parts)))
        texts = F.filter(F.transform(rows, lambda row: row[parts]), lambda text: text.isNotNull())
        return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))

    rows = distinct_blocks(blocks.select("block_id", "doc_id", "page_no", "block_no", "text"))
    pages = rows.groupBy("doc_id", "page_no").agg(
        joined("text", "block_no", "block_id").alias("page"), F.count(F.lit(1)).alias("n"))
    return pages.groupBy("doc_id").agg(
        F.coalesce(joined("page", "page_no"), F.lit("")).alias("text"),
        F.count(F.lit(1)).alias("n_pages"), F.sum("n").alias("n_blocks"))
