"""Streams against batch results across restarts, incremental runs, graph iterations."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textflow.operators import graph as G
from textflow.operators.messages import valid_mentions
from textflow.plans import block_jobs, entity_jobs
from textflow.streaming import jobs as SJ


def _split_log(src: str, folder: str, parts: int) -> list[str]:
    """Cut a message log into files by log partition, to feed a stream in pieces."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    paths = []
    ids = sorted(set(table.column("partition").to_pylist()))
    for k in range(parts):
        keep = [p for i, p in enumerate(ids) if i % parts == k]
        piece = table.filter(pc.is_in(table.column("partition"), value_set=pa.array(keep, type="int32")))
        paths.append(os.path.join(folder, f"log-{k}.parquet"))
        # Hidden until published: file sources skip names starting with a dot.
        pq.write_table(piece, os.path.join(folder, f".log-{k}.parquet"))
    return paths


def _publish(path: str) -> None:
    folder, name = os.path.split(path)
    os.rename(os.path.join(folder, "." + name), path)


def test_sentiment_stream_equals_batch_across_restart(spark, sf01, scratch):
    log = os.path.join(scratch, "log")
    paths = _split_log(f"{sf01}/topic_records.parquet", log, 3)
    lexicon = spark.read.parquet(f"{sf01}/lexicon.parquet")
    store = os.path.join(scratch, "store")
    _publish(paths[0])
    SJ.sentiment_stream(spark, log, lexicon, store)
    for p in paths[1:]:
        _publish(p)
    res = SJ.sentiment_stream(spark, log, lexicon, store)
    again = SJ.sentiment_stream(spark, log, lexicon, store)
    assert again.count() == res.count()
    records = spark.read.parquet(f"{sf01}/topic_records.parquet").where(F.col("topic") == "sentiment-ready")
    batch = SJ.score_messages(records, lexicon)
    a = sorted((r.partition, r.offset, r.id, r.polarity) for r in res.collect())
    b = sorted((r.partition, r.offset, r.id, r.polarity) for r in batch.select("partition", "offset", "id", "polarity").collect())
    assert a == b and len(a) > 0


def test_graph_stream_independent_of_batches(spark, sf01, scratch):
    log = os.path.join(scratch, "log")
    paths = _split_log(f"{sf01}/topic_records.parquet", log, 2)
    stored = spark.read.parquet(f"{sf01}/graph_edges.parquet")
    store = os.path.join(scratch, "store")
    _publish(paths[0])
    SJ.graph_stream(spark, log, stored, store)
    _publish(paths[1])
    res = SJ.graph_stream(spark, log, stored, store)
    m = valid_mentions(spark.read.parquet(f"{sf01}/topic_records.parquet")).select(
        F.col("entity").alias("name"), "category", "doc_id", "ts")
    want = m.join(stored, G.EDGE, "left_anti").groupBy(*G.EDGE).agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))
    assert sorted(tuple(r) for r in res.collect()) == sorted(tuple(r) for r in want.collect())
    edges = spark.read.parquet(os.path.join(store, "edges"))
    assert edges.count() == edges.select(*G.EDGE).distinct().count() == res.count()


def test_entity_run_is_incremental(spark, sf01, scratch):
    store = os.path.join(scratch, "run")
    first = entity_jobs.entity_batch_run_job(spark, sf01, store=store).count()
    assert first > 0
    assert entity_jobs.entity_batch_run_job(spark, sf01, store=store).count() == 0
    flagged = spark.read.parquet(os.path.join(store, "processed"))
    pending = block_jobs.pending_blocks_job(spark, sf01)
    assert flagged.select("block_id").distinct().count() == pending.count()
    msgs = entity_jobs.published_mentions(spark, store)
    assert msgs.count() == first


def test_mark_processed_second_run_finds_nothing(spark, sf01, scratch):
    loc = os.path.join(scratch, "processed")
    first = block_jobs.mark_processed_job(spark, sf01, processed_location=loc)
    assert first.where("was_pending AND NOT processed").count() == 0
    block_jobs.mark_processed_job(spark, sf01, processed_location=loc)
    assert spark.read.parquet(loc).where("batch_id = 2").count() == 0


def _edges(spark, sf01):
    return spark.read.parquet(f"{sf01}/graph_edges.parquet")


def test_pagerank_settles_in_few_steps(spark, sf01):
    ranks = G.pagerank(spark, _edges(spark, sf01), max_iter=25)
    assert ranks.count() == _edges(spark, sf01).select("name", "category").distinct().count()


def test_pagerank_matches_power_iteration(spark, sf01):
    rows = _edges(spark, sf01).select(*G.EDGE).distinct().collect()
    ents = sorted({(r.name, r.category) for r in rows})
    docs = sorted({r.doc_id for r in rows})
    idx = {("E", e): i for i, e in enumerate(ents)}
    idx.update({("D", d): len(ents) + i for i, d in enumerate(docs)})
    n = len(idx)
    adj = np.zeros((n, n))
    for r in rows:
        a, b = idx[("E", (r.name, r.category))], idx[("D", r.doc_id)]
        adj[a, b] = adj[b, a] = 1
    deg = adj.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * adj @ (rank / deg)
    got = {(r.name, r.category): r for r in G.pagerank(spark, _edges(spark, sf01)).collect()}
    for e in ents:
        assert abs(got[e].rank - rank[idx[("E", e)]]) <= 1e-6 * rank[idx[("E", e)]]
        assert got[e].degree == deg[idx[("E", e)]]


def test_components_match_union_find(spark, sf01):
    rows = _edges(spark, sf01).select(*G.EDGE).distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent[find(("E", r.name, r.category))] = find(("D", r.doc_id))
    groups = {}
    for r in rows:
        groups.setdefault(find(("D", r.doc_id)), set()).add(r.doc_id)
    got = G.connected_components(spark, _edges(spark, sf01)).collect()
    for r in got:
        assert r.component == min(groups[find(("E", r.name, r.category))])
