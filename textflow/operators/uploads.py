"""Uploads: validation, safe names, routing, content ids, duplicates and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.functions.filenames import content_id, file_kind, safe_name, suffix, upload_error


def validate(uploads: DataFrame) -> DataFrame:
    """Every upload with its suffix and rejection message (null when accepted)."""
    name = F.col("filename")
    return uploads.select("doc_id", suffix(name).alias("suffix"), upload_error(name).alias("error"))


def route(uploads: DataFrame) -> DataFrame:
    """Every upload with its renderer kind: pdf, image or unsupported."""
    return uploads.select("doc_id", file_kind(F.col("filename")).alias("kind"))


def ingest(uploads: DataFrame) -> DataFrame:
    """Validation, kind and safe stored name of every upload; rejected ones keep their reason."""
    name = F.col("filename")
    err = upload_error(name)
    ok = err.isNull()
    return uploads.select(
        "doc_id", ok.alias("accepted"), err.alias("error"),
        F.when(ok, file_kind(name, unsupported=None)).alias("kind"),
        F.when(ok, safe_name(name)).alias("stored_name"),
        "filename", "content", "uploaded_at",
    )


def accepted(uploads: DataFrame) -> DataFrame:
    """Uploads whose name passes validation."""
    return uploads.where(upload_error(F.col("filename")).isNull())


def with_content_ids(uploads: DataFrame) -> DataFrame:
    """Every upload with its deterministic content id and the number of rows sharing it.

    The group sizes come from a partial aggregation joined back on the id, so a file
    uploaded again and again does not gather its rows in one task.
    """
    ids = uploads.select("doc_id", content_id(F.col("filename"), F.col("content")).alias("content_id"))
    sizes = ids.groupBy("content_id").agg(F.count(F.lit(1)).alias("copies"))
    return ids.join(sizes, "content_id").select("doc_id", "content_id", "copies")


def duplicate_groups(uploads: DataFrame) -> DataFrame:
    """Groups of two or more uploads with equal name and bytes, first copy as original.

    Rows are grouped on a SHA-256 digest of the length-prefixed (name, bytes) pair,
    not on the bytes themselves, so the shuffle carries 32 bytes per upload.
    """
    key = F.sha2(F.concat(
        F.when(F.col("filename").isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.length("filename").cast("string"), F.lit(":"), F.col("filename"))).cast("binary"),
        F.col("content"),
    ), 256)
    return (
        uploads.where(F.col("content").isNotNull())
        .groupBy(key.alias("_key"))
        .agg(
            F.min(F.struct("uploaded_at", "doc_id"))["doc_id"].alias("first_doc_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.max(F.octet_length("content")).cast("bigint").alias("n_bytes"),
        )
        .where(F.col("n_copies") >= 2)
        .drop("_key")
    )


def daily_volume(uploads: DataFrame) -> DataFrame:
    """Uploads and bytes per calendar day and kind (pdf, image, rejected)."""
    return uploads.groupBy(
        F.to_date("uploaded_at").alias("day"), file_kind(F.col("filename"), unsupported="rejected").alias("kind")
    ).agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.sum(F.coalesce(F.octet_length("content"), F.lit(0))).cast("bigint").alias("n_bytes"),
    )


def attach_files(messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each announcing message, the stored upload it names: found, missing or ambiguous.

    ``messages`` has partition, offset, filename and msg_doc_id. Uploads are first
    reduced to one row per file name, so the join carries no repeated names.
    """
    by_name = uploads.where(F.col("filename").isNotNull()).groupBy("filename").agg(
        F.count(F.lit(1)).alias("matches"), F.min("doc_id").alias("_doc")
    )
    joined = messages.join(by_name, "filename", "left")
    n = F.coalesce(F.col("matches"), F.lit(0))
    return joined.select(
        "partition", "offset", "filename", "msg_doc_id",
        n.cast("bigint").alias("matches"),
        F.when(n == 1, "found").when(n == 0, "missing").otherwise("ambiguous").alias("status"),
        F.when(n == 1, F.col("_doc")).alias("match_doc_id"),
    )
