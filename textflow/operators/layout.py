"""Layout regions to text blocks: threshold, class names, crop windows, block rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.schemas import LAYOUT_LABELS

THRESHOLD = 0.5
# OCR crop padding in pixels: left, right, top, bottom.
PAD_LEFT, PAD_RIGHT, PAD_TOP, PAD_BOTTOM = 20, 20, 0, 15

REGION_COLS = ["doc_id", "page_no", "page_width", "page_height", "bbox", "class_id", "score", "ocr_text"]


def layout_type(class_id) -> "F.Column":
    """Class name of a layout class id; null outside the label list."""
    labels = F.array(*[F.lit(x) for x in LAYOUT_LABELS])
    return F.try_element_at(labels, class_id + 1)


def confident(regions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Regions scoring strictly above ``threshold`` with a known class, and their type."""
    return (
        regions.where((F.col("score") > threshold) & F.col("class_id").between(0, len(LAYOUT_LABELS) - 1))
        .withColumn("type", layout_type(F.col("class_id")))
    )


def crop_window(bbox="bbox", width="page_width", height="page_height") -> "F.Column":
    """The padded OCR crop, each side rounded down, then clipped to the page."""
    b = F.col(bbox)
    w, h = F.col(width), F.col(height)

    def clip(v, hi):
        return F.least(F.greatest(F.floor(v), F.lit(0)), hi).cast("int")

    return F.struct(
        clip(b["x1"] - PAD_LEFT, w).alias("x1"),
        clip(b["y1"] - PAD_TOP, h).alias("y1"),
        clip(b["x2"] + PAD_RIGHT, w).alias("x2"),
        clip(b["y2"] + PAD_BOTTOM, h).alias("y2"),
    )


def region_block_id() -> "F.Column":
    """32 hex digits, equal exactly for equal (doc_id, page_no, bbox, class_id, score)."""
    return F.md5(F.to_json(F.struct("doc_id", "page_no", "bbox", "class_id", "score")))


def to_blocks(regions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Block rows from detected regions: confident ones only, unpadded box, flag false.

    Identical region rows count once.
    """
    kept = confident(regions.select(*REGION_COLS).distinct(), threshold)
    return kept.select(
        region_block_id().alias("block_id"), "doc_id", "page_no", "bbox",
        crop_window().alias("crop"), "type", "score",
        F.col("ocr_text").alias("text"), F.lit(False).alias("processed"),
    )


def store_rows(blocks: DataFrame) -> DataFrame:
    """New blocks in the raw block store's layout (flag stored as text)."""
    reading = Window.partitionBy("doc_id", "page_no").orderBy("bbox.y1", "bbox.x1", "block_id")
    order = F.row_number().over(reading) - 1
    return blocks.select(
        "block_id", "doc_id", "page_no", order.cast("int").alias("block_no"), "bbox", "text", "type", "score",
        F.lit("false").alias("processed"),
    )


def layout_profile(regions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: pages, regions, kept regions, their type mix and mean score."""
    r = regions.select(*REGION_COLS).distinct()
    keep = (F.col("score") > threshold) & F.col("class_id").between(0, len(LAYOUT_LABELS) - 1)
    aggs = [
        F.countDistinct("page_no").alias("n_pages"),
        F.count(F.lit(1)).alias("n_regions"),
        F.count(F.when(keep, 1)).alias("n_kept"),
    ]
    for i, label in enumerate(LAYOUT_LABELS):
        aggs.append(F.count(F.when(keep & (F.col("class_id") == i), 1)).alias(f"n_{label.lower()}"))
    aggs.append(F.avg(F.when(keep, F.col("score"))).alias("mean_score"))
    return r.groupBy("doc_id").agg(*aggs).withColumn(
        "dropped_share", F.lit(1.0) - F.col("n_kept") / F.col("n_regions")
    )


def receipts(accepted: DataFrame, regions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One completion row per accepted upload: blocks, pages and last page, 0 when none."""
    kept = confident(regions.select(*REGION_COLS).distinct(), threshold)
    per_doc = kept.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.countDistinct("page_no").alias("n_pages"),
        F.max("page_no").alias("last_page"),
    )
    return accepted.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.col("last_page").cast("int").alias("last_page"),
    )
