"""Tables that a job keeps over many runs, and updates of stored rows by key.

A run writes to several tables: rows, messages, flags. They count only once the run is
recorded as done, which is one step; so a reader sees all that a run wrote or nothing. A
run that was cut short leaves no trace: the next one takes the same number and writes over
what is left of it.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.session import list_children, path_exists
from textflow.sources.topics import write_topic


class Store:
    """The tables in one folder, as the runs recorded under ``runs`` left them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def last(self) -> int:
        """Number of the last run that is done; 0 before the first."""
        return max((int(name) for name in list_children(self.spark, f"{self.folder}/runs") if name.isdigit()), default=0)

    def table(self, name: str, schema: str | T.StructType) -> DataFrame:
        """All rows of a table, with the run that wrote them as ``batch_id``."""
        if not isinstance(schema, str):
            schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        location = f"{self.folder}/{name}"
        if not path_exists(self.spark, location):
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        rows = self.spark.read.schema(f"{schema}, batch_id int").parquet(location)
        return rows.where(F.col("batch_id") <= self.last())

    @contextmanager
    def run(self) -> Iterator[Run]:
        """A new run, recorded as done when the block ends without an error."""
        run = Run(self, self.last() + 1)
        yield run
        run.finish()

    def each_batch(self, process: Callable[[DataFrame, Run], None]) -> Callable[[DataFrame, int], None]:
        """``process`` for the batches of a stream, each of them one run.

        A batch that is done but was not yet noted in the stream's checkpoint comes again; it is
        passed over then. So each batch counts exactly once.
        """
        def one(batch: DataFrame, batch_id: int) -> None:
            if batch_id >= self.last():
                run = Run(self, batch_id + 1)
                process(batch, run)
                run.finish()

        return one


class Run:
    """What one run writes."""

    def __init__(self, store: Store, number: int):
        self.store, self.number = store, number

    def append(self, name: str, rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """Add rows to a table and return those added; with ``keys``, only rows whose key is not stored yet."""
        folder = f"{self.store.folder}/{name}"
        if keys and self.number > 1 and path_exists(self.store.spark, folder):
            stored = self.store.table(name, rows.select(*keys).schema).drop("batch_id")
            rows = rows.join(stored, keys, "left_anti").select(*rows.columns)
        path = f"{folder}/batch_id={self.number}"
        # Stored rows are mostly ids, which this codec halves.
        rows.write.mode("overwrite").parquet(path, compression="zstd")
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def publish(self, records: DataFrame, name: str = "topics") -> None:
        """Add message records to the log in the store."""
        write_topic(records, f"{self.store.folder}/{name}", batch_id=self.number)

    def finish(self) -> None:
        """Record the run as done. Fails if another run with this number was faster."""
        spark = self.store.spark
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.store.folder}/runs/{self.number}")
        mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(mark, False).close()


def updates(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Rows as updates of the given fields; a null is a value like any other."""
    return rows.select(*keys, *[F.struct(F.col(field).alias("value")).alias(field) for field in fields])


def updated(rows: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the newest update of each field, by key; fields without an update stay as they are.

    ``changes`` holds what ``updates`` made, with the number of the run as ``batch_id``. A field
    may be missing from a change (null): then an older one holds.
    """
    fields = [name for name in changes.columns if name not in [*keys, "batch_id"]]
    # Only changed keys are aggregated; one row for each joins the table.
    newest = changes.groupBy(*keys).agg(*[
        F.max_by(field, F.when(F.col(field).isNotNull(), F.col("batch_id"))).alias(f"_{field}") for field in fields])
    joined = rows.join(newest, keys, "left")
    return joined.select(*[
        F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.value")).otherwise(F.col(name)).alias(name)
        if name in fields else F.col(name) for name in rows.columns])
