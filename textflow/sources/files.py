"""Files that arrive in a folder, as a stream of rows with their bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textflow.session import path_exists

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def stream_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder: path, modificationTime, length and content. Empty files give no rows."""
    reader = spark.readStream.format("binaryFile").schema(FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the empty files of a folder, which Spark's file sources pass over."""
    found = []
    if path_exists(spark, folder):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        found = [(status.getPath().toString(),) for status in fs.listStatus(path)
                 if status.isFile() and not status.getLen() and status.getPath().getName()[:1] not in "._"]
    return spark.createDataFrame(found, "path string")
