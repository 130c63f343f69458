"""Jobs that carry a run through several stores: results written back, graphs rebuilt, uploads taken in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object
from textflow.functions.text import normalize_entity
from textflow.operators import blocks as B
from textflow.operators import entities as E
from textflow.operators import graph as G
from textflow.operators import layout as L
from textflow.operators import sentiment as S
from textflow.operators import uploads as U
from textflow.plans.entity_jobs import gazetteer_sql
from textflow.plans.sql_common import DISTINCT_BLOCKS, lexicon_scores
from textflow.session import new_run_dir, stored
from textflow.sources.store import Store, updated, updates
from textflow.sources.tables import load
from textflow.sources.topics import to_records

RESULTS = ["processed", "ner", "polarity", "subjectivity"]
_RESULTS = ("block_id string, processed struct<value:boolean>, ner struct<value:array<struct<entity:string,category:string>>>,"
            " polarity struct<value:double>, subjectivity struct<value:double>")


def write_back_results(store: Store, blocks: DataFrame, gazetteer: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Analyse the pending blocks and store the results by block id; returns the whole block store.

    The stored dump is never rewritten: a run adds updates for the blocks that it read, and
    readers take the newest value of each field. A run that finds nothing pending adds nothing.
    """
    def current() -> DataFrame:
        rows = B.conform_blocks(blocks).withColumns({
            "ner": F.lit(None).cast("array<struct<entity:string,category:string>>"),
            "polarity": F.lit(None).cast("double"), "subjectivity": F.lit(None).cast("double")})
        return updated(rows, store.table("results", _RESULTS), ["block_id"])

    # Fixed here, so that blocks that arrive during the run stay pending.
    pending = stored(current().where("processed = false").select("block_id", "doc_id", "text"), "pending")
    if not pending.isEmpty():
        mentions = E.gazetteer_mentions(pending, "text", ["block_id", "doc_id"], gazetteer)
        scores = S.score_texts(pending, "text", ["block_id"], lexicon).drop("n_matched")
        results = E.nest_mentions(pending, mentions).join(scores, "block_id").withColumn("processed", F.lit(True))
        with store.run() as run:
            run.append("results", updates(results, ["block_id"], RESULTS))
    return current()


def write_back_results_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The block store after entities, sentiment and flag of all pending blocks were written back."""
    return write_back_results(
        Store(spark, store or new_run_dir(spark, "results")), load(spark, tables_dir, "doc_blocks"),
        load(spark, tables_dir, "gazetteer"), load(spark, tables_dir, "lexicon"))


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Edges of the entity graph with the number of mentions behind each."""
    name = normalize_entity(F.col("entity")).alias("name")
    return mentions.groupBy(name, "category", "doc_id").agg(F.count(F.lit(1)).alias("n_mentions"))


def rebuild_graph(store: Store, blocks: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Write the graph of all blocks as a new version and return its edges.

    A version is one run of the store: readers take the last that is done, so they never see
    a graph that is half old and half new.
    """
    texts = B.distinct_blocks(blocks.select("block_id", "doc_id", "text"))
    with store.run() as run:
        edges = run.append("edges", count_mentions(E.gazetteer_mentions(texts, "text", ["block_id", "doc_id"], gazetteer)))
        run.append("entities", G.entity_nodes(edges))
        run.append("documents", G.document_nodes(edges))
    return edges


def compare_graphs(rebuilt: DataFrame, old: DataFrame) -> DataFrame:
    """Edges of both graphs: 'kept', 'added' or 'gone', with the mentions in the rebuilt one."""
    old = old.select(*G.EDGE).distinct().withColumn("stored", F.lit(True))
    both = rebuilt.select(*G.EDGE, "n_mentions").join(old, G.EDGE, "full")
    status = F.when(F.col("n_mentions").isNull(), F.lit("gone")).when(F.col("stored"), F.lit("kept")).otherwise(F.lit("added"))
    return both.select(*G.EDGE, F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"), status.alias("status"))


def graph_rebuild_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The graph rebuilt from all stored blocks, edge by edge against the stored graph."""
    edges = rebuild_graph(Store(spark, store or new_run_dir(spark, "graph-versions")),
                          load(spark, tables_dir, "doc_blocks"), load(spark, tables_dir, "gazetteer"))
    return compare_graphs(edges, load(spark, tables_dir, "graph_edges"))


_EDGES = "name string, category string, doc_id string"


def take_in_uploads(store: Store, uploads: DataFrame, regions: DataFrame, gazetteer: DataFrame, graph: DataFrame) -> None:
    """Store the blocks of accepted uploads, find known entities in them and add these to the graph.

    All of it is one run: blocks, flags, messages, mentions and graph become visible together.
    Uploads of earlier runs are left out, so a second run over the same files adds nothing.
    """
    with store.run() as run:
        fresh = run.append("uploads", U.accepted(uploads).select("doc_id").distinct(), ["doc_id"])
        blocks = run.append("blocks", L.to_blocks(regions.join(fresh, "doc_id", "left_semi")).withColumn("processed", F.lit(True)))
        done = fresh.select(encode_object(docId=F.col("doc_id")).alias("value"))
        mentions = run.append("mentions", E.gazetteer_mentions(blocks, "text", ["block_id", "doc_id"], gazetteer).select(
            "doc_id", "entity", "category"))
        found = mentions.select(encode_object(
            docID=F.col("doc_id"), entity=normalize_entity(F.col("entity")), category=F.col("category")).alias("value"))
        run.publish(to_records(done, "processed-document").unionByName(to_records(found, "ner-finished")))
        known = graph.select(*G.EDGE).unionByName(store.table("edges", _EDGES).select(*G.EDGE))
        edges = run.append("edges", count_mentions(mentions).select(*G.EDGE).join(known, G.EDGE, "left_anti"))
        entities, documents = G.new_nodes(known, edges)
        run.append("entities", entities)
        run.append("documents", documents)


def upload_to_graph_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Entities found in the blocks of accepted uploads, and whether the stored graph lacked them."""
    kept = Store(spark, store or new_run_dir(spark, "upload-to-graph"))
    graph = load(spark, tables_dir, "graph_edges")
    take_in_uploads(kept, load(spark, tables_dir, "uploads"), load(spark, tables_dir, "layout_regions"),
                    load(spark, tables_dir, "gazetteer"), graph)
    found = count_mentions(kept.table("mentions", "doc_id string, entity string, category string"))
    old = graph.select(*G.EDGE).distinct().withColumn("old", F.lit(True))
    return found.join(old, G.EDGE, "left").select(*G.EDGE, "n_mentions", F.col("old").isNull().alias("is_new"))


WRITE_BACK_RESULTS_SQL = rf"""
WITH b AS (SELECT *, lower(regexp_replace(processed, '^\s+|\s+$', '', 'g')) AS flag FROM {DISTINCT_BLOCKS}),
pend AS (SELECT * FROM b WHERE flag = 'false'),
m AS {gazetteer_sql('pend')},
n AS (SELECT block_id, list(struct_pack(entity := entity, category := category)
        ORDER BY start, length(entity) DESC, category) AS ner FROM m GROUP BY block_id),
s AS {lexicon_scores('pend', 'block_id', 'text')}
SELECT b.block_id, doc_id, page_no, block_no, bbox, text, type, score,
  CASE WHEN flag IN ('true', 'false') THEN true END AS processed,
  CASE WHEN flag = 'false' THEN coalesce(n.ner, []) END AS ner, s.polarity, s.subjectivity
FROM b LEFT JOIN n ON b.block_id = n.block_id LEFT JOIN s ON b.block_id = s.block_id
"""

_COUNTED = "SELECT replace(entity, chr(10), ',') AS name, category, doc_id, count(*) AS n_mentions FROM m GROUP BY ALL"

GRAPH_REBUILD_SQL = f"""
WITH m AS {gazetteer_sql('doc_blocks')}, r AS ({_COUNTED}), s AS (SELECT DISTINCT name, category, doc_id, 1 AS stored FROM graph_edges)
SELECT name, category, doc_id, coalesce(n_mentions, 0) AS n_mentions,
  CASE WHEN n_mentions IS NULL THEN 'gone' WHEN stored = 1 THEN 'kept' ELSE 'added' END AS status
FROM r FULL JOIN s USING (name, category, doc_id)
"""

UPLOAD_TO_GRAPH_SQL = f"""
WITH u AS (SELECT doc_id FROM uploads WHERE contains(filename, '.') AND lower(string_split(filename, '.')[-1]) IN ('pdf', 'png', 'jpeg')),
b AS (SELECT row_number() OVER () AS block_id, doc_id, ocr_text AS text FROM (SELECT DISTINCT * FROM layout_regions)
      WHERE score > 0.5 AND class_id BETWEEN 0 AND 4 AND doc_id IN (SELECT doc_id FROM u)),
m AS {gazetteer_sql('b')}, r AS ({_COUNTED})
SELECT *, NOT EXISTS (SELECT 1 FROM graph_edges g
  WHERE g.name = r.name AND g.category = r.category AND g.doc_id = r.doc_id) AS is_new FROM r
"""
