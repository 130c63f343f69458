"""Documents that share most of their entities.

Similarity is the number of entities that two documents share, divided by the number that at
least one of them has. For each document the best ``k`` others are wanted, so most pairs needn't
be looked at:

- Documents with equal sets of entities go on as one, with the few ids that can be listed.
- Of all sets that hold certain entities, those that share no others with a given set are the more
  similar to it the smaller they are. So the ``k + 1`` smallest sets of each entity hold every
  partner that shares just this one, and those of each two entities every partner that shares two.
- Partners that share three or more meet in the two rarest of these, and only where they can still be
  more similar than the ``k`` found so far.
- An entity in at most ``k + 1`` documents needs no second one: its list holds all its sets.

Each pair is scored where it meets and counts only in its rarest shared entities, so it comes up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.operators.graph import EDGE, ENTITY
from textflow.session import stored


def _documents(edges: DataFrame, k: int) -> DataFrame:
    """Each document's ``entities`` from rare to common, how many are ``rare``, and a digest of the set."""
    edges = edges.select(*EDGE).distinct()
    counts = edges.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("n"))
    numbered = stored(counts.withColumn("entity", F.monotonically_increasing_id()), "entity-numbers")
    rows = edges.join(numbered, ENTITY).groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "entity"))), lambda x: x["entity"]).alias("entities"),
        F.count(F.when(F.col("n") <= k + 1, 1)).alias("rare"))
    return rows.withColumn("digest", F.md5(F.to_json("entities")))


def related_documents(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each document, the ``k`` others with the most similar sets of entities.

    Columns: doc_id, rank, other_doc_id, n_shared, similarity. Ties go to the larger number of
    shared entities, then to the smaller id. Documents that share no entity give no row.
    """
    documents = stored(_documents(edges, k), "entity-sets")
    # Sets are numbered in the order of their smallest document, which decides between equals.
    sets = stored(documents.groupBy("digest").agg(
        F.first("entities").alias("entities"), F.first("rare").alias("rare"), F.min("doc_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_docs")).orderBy("first_id").select(
        F.monotonically_increasing_id().alias("set"), "digest", "entities", "rare", "n_docs", F.size("entities").alias("size")), "sets")
    numbered = stored(documents.select("doc_id", "digest").join(sets.select("digest", "set"), "digest").select("doc_id", "set"), "set-members")

    best = _partners(sets, k).unionByName(sets.select(
        "set", F.col("set").alias("other"), F.col("size").cast("bigint").alias("n_shared"), F.lit(1.0).alias("similarity")))
    # No more than k others of one set can be listed, and the document itself may be one of them.
    members = _first(numbered, ["set"], ["doc_id"], k + 1).select(F.col("set").alias("other"), F.col("doc_id").alias("other_doc_id"))
    place = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("similarity"), F.desc("n_shared"), "other_doc_id"))
    listed = best.join(members, "other").withColumn("place", place).where(F.col("place") <= k + 1)
    rows = numbered.join(listed, "set").where("doc_id != other_doc_id")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("place")).cast("int")
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "doc_id", "rank", "other_doc_id", "n_shared", "similarity")


def _first(rows: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each key."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _partners(sets: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar other sets of each set: set, other, n_shared, similarity."""
    order = [F.desc("similarity"), F.desc("n_shared"), "other"]
    # ``after`` counts the entities of the set that are more common than those of the key.
    ones = sets.select("*", F.posexplode("entities").alias("at", "one"))
    twos = ones.where("at >= rare").select("*", F.posexplode(F.expr("slice(entities, at + 2, size)")).alias("next", "two")).withColumn(
        "after", F.expr("size - at - next - 2"))
    # A set with more than k copies needs no others.
    open_ones, open_twos = ones.where(F.col("n_docs") <= k), twos.where(F.col("n_docs") <= k)

    shared = F.array_intersect("entities", "others")
    just_one = F.slice(shared, 1, F.when(F.col("at") < F.col("rare"), 1).otherwise(2)) == F.array("one")
    just_two = F.slice(shared, 1, 3) == F.array("one", "two")
    few = _scored(open_ones, _first(ones, ["one"], ["size", "set"], k + 1), ["one"], just_one).unionByName(
        _scored(open_twos, _first(twos, ["one", "two"], ["size", "set"], k + 1), ["one", "two"], just_two))
    near = stored(_first(few, ["set"], order, k), "near-sets")

    # With k partners at hand, only those that are at least as similar as the last of them matter.
    least = near.groupBy("set").agg(F.when(F.count(F.lit(1)) >= k, F.min("similarity")).alias("least"))
    asking = open_twos.where("after > 0").join(least, "set", "left").withColumn(
        "least", F.coalesce("least", F.lit(0.0))).where("after + 2 >= least * size - 1e-9")
    most = F.least("after", "other_after") + 2
    possible = most >= F.col("least") * (F.col("size") + F.col("other_size") - most) - 1e-9
    more = _scored(asking, twos.where("after > 0"), ["one", "two"], possible & (
        F.slice(shared, 1, 2) == F.array("one", "two")) & (F.size(shared) > 2))
    return _first(near.unionByName(more), ["set"], order, k)


def _scored(some: DataFrame, others: DataFrame, keys: list[str], where: Column) -> DataFrame:
    """Pairs of different sets that meet in a key and fulfil ``where``, with their similarity."""
    columns = [F.col("set").alias("other"), F.col("entities").alias("others"), F.col("size").alias("other_size")]
    if "after" in others.columns:
        columns.append(F.col("after").alias("other_after"))
    n = F.size(F.array_intersect("entities", "others")).cast("bigint")
    return some.join(others.select(*keys, *columns), keys).where(F.col("set") != F.col("other")).where(where).select(
        "set", "other", "size", "other_size", n.alias("n_shared")).select("set", "other", "n_shared", (
        F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))).alias("similarity"))


RELATED_DOCUMENTS_SQL = """
WITH e AS (SELECT DISTINCT name, category, doc_id FROM graph_edges),
n AS (SELECT doc_id, count(*) AS n FROM e GROUP BY doc_id),
p AS (SELECT a.doc_id, b.doc_id AS other_doc_id, count(*) AS n_shared
      FROM e a JOIN e b ON a.name = b.name AND a.category = b.category AND a.doc_id <> b.doc_id GROUP BY ALL),
s AS (SELECT p.*, n_shared / (x.n + y.n - n_shared) AS similarity
      FROM p JOIN n x ON p.doc_id = x.doc_id JOIN n y ON p.other_doc_id = y.doc_id),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, n_shared DESC, other_doc_id) AS k FROM s)
SELECT doc_id, CAST(k AS INTEGER) AS rank, other_doc_id, n_shared, similarity FROM r WHERE k <= 10
"""
