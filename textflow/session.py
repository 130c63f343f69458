"""Session helpers: the shared work folder and a sensible default session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "textflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings suited to text jobs.

    AQE coalesces small shuffles and splits skewed join partitions at run time, which
    matters here because one scanned archive can hold a tenth of all blocks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # A JSON message that repeats a key is still a message.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage, keep stream progress or stage a snapshot write there,
    never to a machine-local folder, so a lost executor cannot lose the data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; textflow needs a shared folder for "
            "checkpoints and snapshots"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/textflow/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation. The
    shuffle files behind the table are dropped as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, as tables of several files are."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def finished_batches(spark: SparkSession, table: str) -> set[int]:
    """Ids of the batches of ``table`` that were written to the end."""
    names = [name for name in list_children(spark, table) if name.startswith("batch_id=")]
    return {int(name.split("=", 1)[1]) for name in names if path_exists(spark, f"{table}/{name}/_SUCCESS")}


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    fs = hadoop_path.getFileSystem(conf)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
