"""Graph jobs: nodes and edges from mention messages, merges, lookups and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.operators import graph as G
from textflow.operators import sketches
from textflow.operators.related import related_documents
from textflow.operators.messages import reject_rows, split_rejects, valid_mentions, with_fields
from textflow.plans.sql_common import MESSAGES, VALID_MENTIONS
from textflow.session import finished_batches, new_run_dir
from textflow.sources.tables import append_table, load

MENTION_KEYS = ("docID", "entity", "category")


def _mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_mentions(load(spark, tables_dir, "topic_records"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "graph_edges").select(*G.EDGE)


def entity_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity nodes from valid mention messages, with their document counts."""
    return G.entity_nodes(G.edges_from_mentions(_mentions(spark, tables_dir)))


def document_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document nodes from valid mention messages, with their entity counts."""
    return G.document_nodes(G.edges_from_mentions(_mentions(spark, tables_dir)))


def found_in_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct FOUND_IN edges from valid mention messages."""
    return G.edges_from_mentions(_mentions(spark, tables_dir))


def mention_category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: valid mention messages, distinct entities and distinct documents.

    Distinct counts are de-duplications on (category, value) followed by counts.
    """
    m = _mentions(spark, tables_dir).select("category", "entity", "doc_id")
    msgs = m.groupBy("category").agg(F.count(F.lit(1)).alias("n_messages"))
    ents = m.select("category", "entity").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("n_entities"))
    docs = m.select("category", "doc_id").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("n_docs"))
    return msgs.join(ents, "category").join(docs, "category")


def approx_distinct_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: HyperLogLog estimates of distinct entities and documents."""
    m = _mentions(spark, tables_dir).select("category", "entity", F.col("doc_id").alias("docs"))
    return sketches.approx_distinct(m, "category", ["entity", "docs"]).select(
        "category", F.col("est_entity").alias("est_entities"), F.col("est_docs"), "n_messages"
    )


def merge_graph(spark: SparkSession, stored: DataFrame, records: DataFrame, store: str, batch_id: int | None = None) -> DataFrame:
    """Merge mention messages into the graph stored at ``store``; returns the merged edges.

    Only unseen edges, entity nodes and document nodes are appended, each in the
    batch's own folder, so a replayed batch replaces itself and a replay of old
    messages adds nothing. Invalid messages go to the rejects table. The graph is
    ``stored`` and what other batches added at ``store``.
    """
    finished = finished_batches(spark, f"{store}/edges")
    if batch_id is None:
        batch_id = max(finished, default=0) + 1
    if finished - {batch_id}:
        added = spark.read.parquet(f"{store}/edges").where(F.col("batch_id") != batch_id)
        stored = stored.select(*G.EDGE).unionByName(added.select(*G.EDGE))
    split = split_rejects(records.where(F.col("topic") == "ner-finished"), MENTION_KEYS)
    append_table(reject_rows(split, "graph_merge"), f"{store}/rejects", batch_id=batch_id)
    incoming = G.edges_from_mentions(valid_mentions(records))
    merged = G.merge_edges(stored, incoming)
    new_edges = merged.where("is_new").select(*G.EDGE)
    append_table(new_edges, f"{store}/edges", batch_id=batch_id)
    ents, docs = G.new_nodes(stored, spark.read.parquet(f"{store}/edges/batch_id={batch_id}"))
    append_table(ents, f"{store}/entities", batch_id=batch_id)
    append_table(docs, f"{store}/documents", batch_id=batch_id)
    return merged


def graph_merge_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merged edge set of the stored graph and the mention messages, with ``is_new``."""
    store = store or new_run_dir(spark, "graph")
    return merge_graph(spark, _edges(spark, tables_dir), load(spark, tables_dir, "topic_records"), store)


def documents_with_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges of every gazetteer name, in any category."""
    return G.documents_with(_edges(spark, tables_dir), load(spark, tables_dir, "gazetteer"))


def entities_in_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entities of the documents announced in new-document messages."""
    msgs = with_fields(load(spark, tables_dir, "topic_records").where(F.col("topic") == "new-document"), ["docId"])
    wanted = msgs.where("valid").select(F.col("docId").alias("doc_id"))
    return G.entities_in(_edges(spark, tables_dir), wanted)


def entity_document_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of every entity node and its share of all documents."""
    return G.entity_degrees(_edges(spark, tables_dir))


def top_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten entities found in the most documents."""
    return G.top_entities(_edges(spark, tables_dir), 10)


def entity_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity pairs sharing documents, with the number shared."""
    return G.cooccurrence(_edges(spark, tables_dir))


def entity_case_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case, commas or spacing, grouped by their folded form."""
    e = _edges(spark, tables_dir)
    folded = F.trim(F.regexp_replace(F.translate(F.lower("name"), ",", " "), r"\s+", " "))
    names = e.select("name", "doc_id").withColumn("folded", folded)
    variants = names.select("folded", "name").distinct().groupBy("folded").agg(
        F.sort_array(F.collect_list("name")).alias("variants")
    ).where(F.size("variants") >= 2)
    docs = names.select("folded", "doc_id").distinct().groupBy("folded").agg(F.count(F.lit(1)).alias("n_docs"))
    return variants.join(docs, "folded").select(
        "folded", F.size("variants").cast("int").alias("n_variants"), "variants", "n_docs"
    )


def entity_graph_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected component of every entity, named by its smallest document id."""
    return G.connected_components(spark, _edges(spark, tables_dir))


def related_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the ten others that share most of its entities."""
    return related_documents(_edges(spark, tables_dir), 10)


def entity_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every entity in the entity-document graph."""
    return G.pagerank(spark, _edges(spark, tables_dir))


ENTITY_NODES_SQL = f"""
SELECT entity AS name, category, count(DISTINCT doc_id) AS n_docs FROM {VALID_MENTIONS} GROUP BY entity, category
"""

DOCUMENT_NODES_SQL = f"""
SELECT doc_id, count(DISTINCT (entity, category)) AS n_entities FROM {VALID_MENTIONS} GROUP BY doc_id
"""

FOUND_IN_EDGES_SQL = f"""
SELECT DISTINCT entity AS name, category, doc_id FROM {VALID_MENTIONS}
"""

MENTION_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n_messages, count(DISTINCT entity) AS n_entities, count(DISTINCT doc_id) AS n_docs
FROM {VALID_MENTIONS} GROUP BY category
"""

GRAPH_MERGE_SQL = f"""
WITH s AS (SELECT DISTINCT name, category, doc_id FROM graph_edges),
n AS (SELECT DISTINCT entity AS name, category, doc_id FROM {VALID_MENTIONS})
SELECT name, category, doc_id, false AS is_new FROM s
UNION ALL
SELECT name, category, doc_id, true AS is_new FROM (SELECT * FROM n EXCEPT SELECT * FROM s)
"""

DOCUMENTS_WITH_ENTITIES_SQL = """
SELECT name, category, doc_id FROM graph_edges WHERE name IN (SELECT name FROM gazetteer)
"""

ENTITIES_IN_DOCUMENTS_SQL = f"""
SELECT doc_id, name, category FROM graph_edges WHERE doc_id IN (
  SELECT json_extract_string(v, '$.docId') FROM {MESSAGES}
  WHERE topic = 'new-document' AND is_obj AND json_type(v, '$.docId') = 'VARCHAR')
"""

ENTITY_DOCUMENT_COUNTS_SQL = """
SELECT name, category, count(DISTINCT doc_id) AS n_docs,
  count(DISTINCT doc_id) / (SELECT count(DISTINCT doc_id) FROM graph_edges) AS share
FROM graph_edges GROUP BY name, category
"""

TOP_ENTITIES_SQL = """
WITH d AS (SELECT name, category, count(DISTINCT doc_id) AS n_docs FROM graph_edges GROUP BY name, category)
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, name, category) AS INTEGER) AS rank, name, category, n_docs
FROM d ORDER BY n_docs DESC, name, category LIMIT 10
"""

ENTITY_COOCCURRENCE_SQL = """
WITH e AS (SELECT DISTINCT name, category, doc_id FROM graph_edges)
SELECT a.name AS a_name, a.category AS a_category, b.name AS b_name, b.category AS b_category, count(*) AS n_docs
FROM e a JOIN e b ON a.doc_id = b.doc_id AND (a.name < b.name OR (a.name = b.name AND a.category < b.category))
GROUP BY ALL
"""

ENTITY_CASE_VARIANTS_SQL = r"""
WITH n AS (SELECT name, doc_id, trim(regexp_replace(replace(lower(name), ',', ' '), '\s+', ' ', 'g')) AS folded FROM graph_edges),
v AS (SELECT folded, list(DISTINCT name ORDER BY name) AS variants FROM n GROUP BY folded HAVING count(DISTINCT name) >= 2)
SELECT v.folded, CAST(len(v.variants) AS INTEGER) AS n_variants, v.variants,
  (SELECT count(DISTINCT doc_id) FROM n WHERE n.folded = v.folded) AS n_docs
FROM v
"""

