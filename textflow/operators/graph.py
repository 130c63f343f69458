"""The entity graph: Entity(name, category) -[FOUND_IN]-> Document(doc_id).

Nodes and edges are DataFrames. Distinct counts are computed as a de-duplication on
the full edge followed by a plain count, so the shuffle is keyed by the whole edge
and one entity found in a third of all documents does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textflow.operators.common import sized_broadcast
from textflow.operators.components import smallest_reachable
from textflow.session import stored

EDGE = ["name", "category", "doc_id"]
ENTITY = ["name", "category"]

# Documents with more edges than this are split into salted pieces in self-joins.
HOT_DOC_EDGES = 5_000
SALT = 16


def edges_from_mentions(mentions: DataFrame) -> DataFrame:
    """Distinct FOUND_IN edges from mention rows (doc_id, entity, category)."""
    return mentions.select(F.col("entity").alias("name"), "category", "doc_id").distinct()


def entity_nodes(edges: DataFrame) -> DataFrame:
    """One node per exact (name, category) with its number of distinct documents."""
    return edges.select(*EDGE).distinct().groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("n_docs"))


def document_nodes(edges: DataFrame) -> DataFrame:
    """One node per document with its number of distinct entities."""
    return edges.select(*EDGE).distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_entities"))


def merge_edges(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The union of stored and incoming edges, with ``is_new`` for edges not stored.

    Merging the same incoming edges again yields the same set with ``is_new`` false.
    """
    stored_e = stored.select(*EDGE).distinct()
    new = incoming.select(*EDGE).distinct().join(stored_e, EDGE, "left_anti")
    return stored_e.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def new_nodes(stored: DataFrame, new_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entity and document nodes that the new edges introduce."""
    ents = new_edges.select(*ENTITY).distinct().join(stored.select(*ENTITY).distinct(), ENTITY, "left_anti")
    docs = new_edges.select("doc_id").distinct().join(stored.select("doc_id").distinct(), "doc_id", "left_anti")
    return ents, docs


def documents_with(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Edges of the given entity names, in any category (a one-hop lookup)."""
    keys = sized_broadcast(names.select("name").distinct())
    return edges.join(keys, "name", "left_semi").select(*EDGE)


def entities_in(edges: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Edges of the given documents (a one-hop lookup)."""
    keys = sized_broadcast(doc_ids.select("doc_id").distinct())
    return edges.join(keys, "doc_id", "left_semi").select("doc_id", "name", "category")


def entity_degrees(edges: DataFrame) -> DataFrame:
    """Each entity's number of documents and its share of all documents."""
    nodes = entity_nodes(edges)
    total = edges.select("doc_id").distinct().agg(F.count(F.lit(1)).alias("_total"))
    return nodes.crossJoin(F.broadcast(total)).select(
        *ENTITY, "n_docs", (F.col("n_docs") / F.col("_total")).alias("share")
    )


def top_entities(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities found in the most documents, ties by name then category."""
    top = entity_nodes(edges).orderBy(F.desc("n_docs"), "name", "category").limit(k)
    order = Window.orderBy(F.desc("n_docs"), "name", "category")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *ENTITY, "n_docs")


def cooccurrence(edges: DataFrame, hot_edges: int = HOT_DOC_EDGES, salt: int = SALT) -> DataFrame:
    """Pairs of entities sharing documents, with the number of shared documents.

    Pairs come from a self-join on ``doc_id``. A document with more than ``hot_edges``
    entities would make one task emit all its pairs, so such documents are split: each
    side's rows are bucketed by a hash of the entity and replicated across the other
    side's buckets, and the join key becomes (doc_id, left bucket, right bucket). Every
    pair is still produced exactly once, spread over ``salt`` squared tasks.
    """
    e = edges.select(*EDGE).distinct()
    degree = e.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_deg"))
    hot = sized_broadcast(degree.where(F.col("_deg") > hot_edges).select("doc_id", F.lit(salt).alias("_s")))
    e = e.join(hot, "doc_id", "left").withColumn("_s", F.coalesce("_s", F.lit(1)))
    bucket = F.pmod(F.xxhash64("name", "category"), F.col("_s"))
    fan = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = e.select(
        "doc_id", bucket.alias("_lb"), fan.alias("_rb"),
        F.col("name").alias("a_name"), F.col("category").alias("a_category"),
    )
    right = e.select(
        "doc_id", fan.alias("_lb"), bucket.alias("_rb"),
        F.col("name").alias("b_name"), F.col("category").alias("b_category"),
    )
    less = (F.col("a_name") < F.col("b_name")) | (
        (F.col("a_name") == F.col("b_name")) & (F.col("a_category") < F.col("b_category"))
    )
    pairs = left.join(right, ["doc_id", "_lb", "_rb"]).where(less)
    return pairs.groupBy("a_name", "a_category", "b_name", "b_category").agg(F.count(F.lit(1)).alias("n_docs"))


def _bipartite(edges: DataFrame) -> DataFrame:
    """Distinct edges with an entity key that cannot collide with a document id."""
    return edges.select(*EDGE).distinct().withColumn("ent", F.to_json(F.struct(*ENTITY)))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every entity: the smallest doc_id reachable through shared documents.

    Documents sort before entities in the common graph, so the smallest node of a
    component is a document. Sizes are counted before they are joined, by component.
    """
    e = _bipartite(edges)
    doc, ent = F.concat(F.lit("D"), F.col("doc_id")), F.concat(F.lit("E"), F.col("ent"))
    found = smallest_reachable(e.select(doc.alias("a"), ent.alias("b")))
    entities = found.where(F.col("node").startswith("E"))
    is_entity = F.col("node").startswith("E").cast("long")
    # The smallest document itself is no row of its own component.
    sizes = found.groupBy("component").agg(
        F.sum(is_entity).alias("n_entities"), (F.sum(1 - is_entity) + 1).alias("n_docs"))
    names = e.select(ent.alias("node"), *ENTITY).distinct()
    return entities.join(names, "node").join(sizes, "component").select(
        *ENTITY, F.expr("substring(component, 2)").alias("component"), "n_entities", "n_docs")


def pagerank(
    spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_iter: int = 1000,
) -> DataFrame:
    """PageRank of every entity in the undirected entity-document graph.

    Entities and documents are nodes of one graph of V nodes; every edge is followed both ways:
    rank(v) = (1 - d) / V + d * sum(rank(u) / degree(u)). A document's rank follows from those of
    its entities, so only entities keep one: x = b + d * d * M x, where M walks from entities to
    documents and back. The eigenvalues of M lie between 0 and 1. Chebyshev's iteration makes use
    of that and needs a third of the steps that repeated multiplication takes.

    What is missing from the equation, relative to the degrees, shrinks by at least d * d with each
    walk. So the largest such residual, divided by 1 - d * d, bounds how far any rank is from the
    fixed point; the loop stops once that is below ``tol`` of every rank.
    """
    distinct = edges.select(*EDGE).distinct()
    entities = stored(distinct.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("degree")).withColumn(
        "ent", F.monotonically_increasing_id()), "rank-entities")
    documents = stored(distinct.groupBy("doc_id").agg(F.count(F.lit(1)).alias("doc_degree")).withColumn(
        "doc", F.monotonically_increasing_id()), "rank-documents")
    arcs = stored(distinct.join(entities, ENTITY).join(documents, "doc_id").select("ent", "doc", "doc_degree"), "rank-arcs")
    base = (1.0 - damping) / max(1, entities.count() + documents.count())

    # The eigenvalues of 1 - d * d * M lie in middle - half to middle + half.
    middle, half = 1.0 - damping**2 / 2, damping**2 / 2
    ranks = entities.select("ent", "degree", F.lit(base).alias("rank"), F.lit(0.0).alias("move"))
    ratio, keep, gain = half / middle, 0.0, 1 / middle
    for _ in range(max_iter):
        there = arcs.join(ranks.select("ent", (F.col("rank") / F.col("degree")).alias("part")), "ent").groupBy("doc").agg(
            ((F.lit(base) + F.lit(damping) * F.sum("part")) / F.first("doc_degree")).alias("part"))
        back = arcs.select("ent", "doc").join(there, "doc").groupBy("ent").agg(F.sum("part").alias("sum"))
        missing = F.lit(base) + F.lit(damping) * F.col("sum") - F.col("rank")
        move = F.lit(keep) * F.col("move") + F.lit(gain) * F.col("missing")
        ranks = stored(ranks.join(back, "ent").withColumn("missing", missing).select(
            "ent", "degree", (F.col("rank") + move).alias("rank"), move.alias("move"), F.col("rank").alias("old"), "missing"), "ranks")
        following = 1 / (2 * middle / half - ratio)
        ratio, keep, gain = following, following * ratio, 2 * following / half
        worst, least = ranks.agg(F.max(F.abs("missing") / F.col("degree")), F.min(F.col("old") / F.col("degree"))).first()
        if worst is None or worst / (1 - damping**2) < tol * least:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    return entities.join(ranks.select("ent", F.col("old").alias("rank")), "ent").select(*ENTITY, "rank", "degree")
