"""Mixing sources to target weights by repeating documents.

A source's repetition rate is its target divided by its size. Each document goes into
the mix ``floor(rate)`` times, and once more if its own draw, a hash of its id, falls
below the source's threshold. The threshold is the rate's fraction, moved to where the
drawn words come nearest to the target: with plain draws, one long document more or less
can throw a small source far off.

Everything here is a DataFrame expression. Documents are aggregated before they are
shuffled, and what is joined to them has one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.llm.common import WORD, text_of
from textflow.session import stored

#: Steps in which a source's threshold can be set.
DRAWS = 4096


def word_count(column: str = "text") -> Column:
    """Number of words of a text, 0 for null."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order and null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))


def target_sizes(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, divided by weight, at most ``most`` sizes each.

    ``sizes`` has ``source``, ``source_size`` and ``weight``, one row for each source. What
    a source can't take is shared by weight among the others, until none is above its
    limit. In the end all sources below their limit get one amount for each unit of weight.
    With sources sorted by the amount that fills them, and the first n taken as full, the
    rest would get ``left / open_weight`` each; that rises as long as the next one does
    fill up and falls after, so the largest such value is the amount.
    """
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * F.lit(float(share))
    left = total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    amount = F.max(left / open_weight).over(every)
    return sizes.withColumn("target", F.least(limit, amount * F.col("weight")))


def mix_sources(
    documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Add to each document how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (words that the mix should
    take from the source) and ``copies``. They replace columns of the same names. Weights
    are given to the sources in turn (see ``cyclic_weights``); a null source is a source
    too. A null text has size 0. Draws depend on ``doc_id`` and ``seed`` alone, so reruns
    agree; rows that repeat an id share a draw. A source without words has no target, and
    its documents are taken once, as they change nothing.
    """
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(DRAWS)).cast("int")
    rows = documents.drop("size", "source_size", "target", "copies").withColumn("size", word_count())
    drawn = stored(
        rows.select("source", "size", draw.alias("draw")).groupBy("source", "draw")
        .agg(F.sum("size").alias("size")), "source-sizes")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(cyclic_weights(sizes, weights), share, most)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(1.0))
    once_more = F.col("target") - F.floor("rate") * F.col("source_size")

    # Where the words drawn so far come nearest to those still needed lies the threshold.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    steps = drawn.withColumn("words", so_far).select(F.col("source").alias("_source"), "draw", "words")
    nearest = (
        steps.join(rates, steps["_source"].eqNullSafe(rates["source"]))
        .groupBy("_source")
        .agg(F.min(F.struct(F.abs(F.col("words") - once_more).alias("miss"), F.col("draw"))).alias("step"),
             F.first(once_more).alias("needed"))
        .select("_source", F.when(F.col("needed") <= F.col("step.miss"), -1).otherwise(F.col("step.draw"))
                .alias("_threshold"))
    )
    plan = rates.join(nearest, rates["source"].eqNullSafe(nearest["_source"])).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor("rate").cast("int").alias("_times"),
        "_threshold")
    copies = F.col("_times") + F.when(draw <= F.col("_threshold"), 1).otherwise(0)
    return (
        rows.join(F.broadcast(plan), rows["source"].eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .drop("_source", "_times", "_threshold")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    taken = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", taken).drop("_copy")
