"""Layout jobs: confident regions, crop windows, block rows and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object
from textflow.operators import layout as L
from textflow.session import new_run_dir
from textflow.sources.store import Store
from textflow.sources.tables import load
from textflow.sources.topics import to_records


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "layout_regions")


def confident_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions above the confidence threshold with their class name."""
    return L.confident(_regions(spark, tables_dir)).select("doc_id", "page_no", "bbox", "class_id", "type", "score")


def crop_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's padded, page-clipped OCR crop window."""
    return _regions(spark, tables_dir).select("doc_id", "page_no", "bbox", L.crop_window().alias("crop"))


def document_layout_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: pages, regions, kept regions and their type mix."""
    return L.layout_profile(_regions(spark, tables_dir))


def load_layout_blocks(store: Store, regions: DataFrame) -> DataFrame:
    """Add the confident regions as blocks and announce each document; returns the whole block store.

    Blocks that earlier runs stored are left out, so the same regions add nothing.
    """
    blocks = L.to_blocks(regions)
    with store.run() as run:
        added = run.append("blocks", blocks, ["block_id"])
        done = added.select("doc_id").distinct().select(encode_object(docId=F.col("doc_id")).alias("value"))
        run.publish(to_records(done, "processed-document"))
    return store.table("blocks", blocks.schema).drop("batch_id")


def layout_to_blocks_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Block rows from detected regions, appended to a block store and announced."""
    return load_layout_blocks(Store(spark, store or new_run_dir(spark, "layout")), _regions(spark, tables_dir))


CONFIDENT_REGIONS_SQL = """
SELECT doc_id, page_no, bbox, class_id,
  ['Text', 'Title', 'List', 'Table', 'Figure'][class_id + 1] AS type, score
FROM layout_regions WHERE score > 0.5 AND class_id BETWEEN 0 AND 4
"""

_CROP = """struct_pack(
    x1 := CAST(least(greatest(floor(bbox.x1 - 20), 0), page_width) AS INTEGER),
    y1 := CAST(least(greatest(floor(bbox.y1), 0), page_height) AS INTEGER),
    x2 := CAST(least(greatest(floor(bbox.x2 + 20), 0), page_width) AS INTEGER),
    y2 := CAST(least(greatest(floor(bbox.y2 + 15), 0), page_height) AS INTEGER))"""

CROP_WINDOWS_SQL = f"SELECT doc_id, page_no, bbox, {_CROP} AS crop FROM layout_regions"

DOCUMENT_LAYOUT_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM layout_regions), k AS (SELECT *, score > 0.5 AND class_id BETWEEN 0 AND 4 AS kept FROM r)
SELECT doc_id, count(DISTINCT page_no) AS n_pages, count(*) AS n_regions, count(*) FILTER (WHERE kept) AS n_kept,
  count(*) FILTER (WHERE kept AND class_id = 0) AS n_text, count(*) FILTER (WHERE kept AND class_id = 1) AS n_title,
  count(*) FILTER (WHERE kept AND class_id = 2) AS n_list, count(*) FILTER (WHERE kept AND class_id = 3) AS n_table,
  count(*) FILTER (WHERE kept AND class_id = 4) AS n_figure, avg(score) FILTER (WHERE kept) AS mean_score,
  1 - count(*) FILTER (WHERE kept) / count(*) AS dropped_share
FROM k GROUP BY doc_id
"""
