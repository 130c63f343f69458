"""Message logs: ``(topic, partition, offset, ts, key, value)`` records.

A log is a folder of Parquet files, read in batch or as a file stream that starts at
the earliest record. A Kafka topic can be used instead when the Kafka connector is on
the class path; its records have the same columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.schemas import TOPIC_RECORDS
from textflow.session import is_folder


def stream_table(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, whether it is a folder or a single file.

    File streams watch folders, so a single file is read through its folder with a filter.
    """
    location = location.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", posixpath.basename(location)).parquet(posixpath.dirname(location))


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a message log, optionally only one topic, as a batch or a stream."""
    if stream:
        df = stream_table(spark, location, TOPIC_RECORDS, max_files_per_trigger)
    else:
        df = spark.read.schema(TOPIC_RECORDS).parquet(location)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_kafka(spark: SparkSession, servers: str, topics: str, stream: bool = True) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset, with the log's columns."""
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return df.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("ts"), "key", "value",
    )


def to_records(df: DataFrame, topic: str, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape rows holding a JSON ``value`` (and optional ``key``) as message records."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        F.col(value).cast("binary").alias("value"),
    )


def write_topic(df: DataFrame, location: str, batch_id: int | None = None) -> None:
    """Publish message records by appending them to the log folder, one folder per topic.

    With a ``batch_id`` the batch lands in its own folder and a retry replaces it.
    """
    base = location.rstrip("/")
    if batch_id is None:
        df.write.mode("append").partitionBy("topic").parquet(base)
    else:
        df.write.mode("overwrite").partitionBy("topic").parquet(f"{base}/batch_id={int(batch_id)}")


def write_kafka(df: DataFrame, servers: str) -> None:
    """Publish message records to Kafka; the ``topic`` column names each record's topic."""
    df.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()


def write_topic_stream(df: DataFrame, location: str, checkpoint: str):
    """Start a stream that appends keyed message records to a log folder."""
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
        .partitionBy("topic")
        .start()
    )
