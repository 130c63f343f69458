"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textflow.session import stored


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, or itself."""
    below = pairs.select(F.col("node").alias("hub"), F.col("other").alias("least"))
    itself = pairs.select(F.col("other").alias("hub"), F.col("other").alias("least"))
    least = below.unionByName(itself).groupBy("hub").agg(F.min("least").alias("least"))
    return pairs.join(least, pairs["other"] == least["hub"]).select("node", F.col("least").alias("other"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    others = pairs.join(least, "node").where("other != least").select(F.col("other").alias("node"), "least")
    return least.unionByName(others).withColumnRenamed("least", "other")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, itself included.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't
    matter. Returns ``node`` and ``component`` for every node of an edge between two
    different nodes. The graph is turned into stars by linking neighbours to smaller ones
    in alternation, which takes about the logarithm of the largest diameter in rounds. No
    node's neighbours are ever gathered: each round is joins and minimums.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    before = None
    while True:
        pairs = stored(pairs.distinct(), "components")
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or not state[0]:
            return pairs.withColumnRenamed("other", "component")
        before = state
        pairs = _small_star(_large_star(pairs).distinct())
