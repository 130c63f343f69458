"""Approximate statistics: distinct counts, quantiles and heavy-hitter terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per group, plus the exact row count.

    With ``rsd`` = 0.01 the standard error is about 1%, so an estimate is within 5% of
    the truth with overwhelming probability; the sketches merge per task before the
    shuffle, so the cost does not depend on how many distinct values there are.
    """
    return df.groupBy(group).agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(f"est_{c}") for c in cols],
        F.count(F.lit(1)).alias("n_messages"),
    )


def length_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and max, and approximate median and 90th percentile, per group.

    ``percentile_approx`` returns values that occur, with a rank error of at most
    1 / ``accuracy`` of the group size.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
        F.max(value).cast("int").alias("max_len"),
    ).select(group, "n_blocks", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), "max_len")


def heavy_hitters(terms: DataFrame, col: str = "term", support: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Terms that make up at least ``support`` of all occurrences, with their counts.

    First pass: Spark's frequent-items sketch (Karp, Shenker and Papadimitriou) with
    support ``support - slack`` keeps a bounded candidate set, at most about
    1 / (support - slack) terms, whatever the vocabulary size. Second pass: the
    candidates are counted exactly in one aggregation that also counts all
    occurrences, and those below ``support - slack / 2`` of the total are dropped.
    """
    lower = support - slack
    candidates = terms.stat.freqItems([col], lower).first()[0] or []
    cand = F.array(*[F.lit(c) for c in candidates]) if candidates else F.array().cast("array<string>")
    bucket = F.when(F.array_contains(cand, F.col(col)), F.col(col))
    counts = terms.groupBy(bucket.alias(col)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return (
        counts.where(F.col(col).isNotNull())
        .crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.col("_t") * F.lit(support - slack / 2))
        .select(col, F.col("n").cast("double").alias("est_count"))
    )
