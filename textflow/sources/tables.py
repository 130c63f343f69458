"""Stored tables: scan, conform, append, count and poll.

Tables are Parquet folders. A table written here is append-only: rows are added under
a ``batch_id`` sub-folder, so that a retried batch replaces only its own rows and a
reader never sees half a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textflow.session import path_exists


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table; with a schema, only the declared columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder of tables."""
    return read_table(spark, table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become null, others are cast.

    Casts are ``try_cast`` so a bad value becomes null instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(df: DataFrame, location: str, schema: T.StructType, keys: list[str], reset: bool = False) -> DataFrame:
    """Write ``df`` conformed to ``schema`` as the table at ``location``.

    The table is created when absent. An existing table is replaced only when ``reset`` is
    true; otherwise rows whose ``keys`` are not stored yet are added, so a second load of the
    same rows changes nothing. Returns the table as stored.
    """
    spark = df.sparkSession
    rows = conform(df, schema)
    exists = path_exists(spark, location)
    if exists and not reset:
        rows = rows.join(read_table(spark, location, schema).select(*keys), keys, "left_anti").select(*schema.names)
    rows.write.mode("overwrite" if reset or not exists else "append").parquet(location)
    return read_table(spark, location, schema)


def append_table(df: DataFrame, location: str, batch_id: int | None = None) -> None:
    """Append rows to the table at ``location``.

    With a ``batch_id`` the rows go to their own ``batch_id=N`` folder, which is
    overwritten on a retry of the same batch; that makes the append idempotent.
    """
    if batch_id is None:
        df.write.mode("append").parquet(location)
    else:
        df.write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch_id={int(batch_id)}")


def count_records(spark: SparkSession, location: str) -> DataFrame:
    """Row count of the whole table at ``location``, as one row ``n``."""
    return read_table(spark, location).agg(F.count(F.lit(1)).alias("n"))


def changed_since(df: DataFrame, ts_col: str, last_check) -> DataFrame:
    """Rows strictly newer than ``last_check``, with ``next_mark``, the largest ts returned.

    The filter is a plain comparison, so it reaches the Parquet scan as a pushed filter.
    ``next_mark`` is a global maximum over the returned rows: a partial maximum per task
    and one small final step, never a collect of the rows.
    """
    # As text, so that the session's time zone doesn't shift an unzoned mark.
    mark = F.lit(str(last_check)).cast(df.schema[ts_col].dataType)
    newer = df.where(F.col(ts_col) > mark)
    top = newer.agg(F.max(ts_col).alias("next_mark"))
    return newer.crossJoin(F.broadcast(top))

