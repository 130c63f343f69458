"""Related documents against a comparison of all pairs."""

import random

import duckdb
import pandas as pd

from textflow.operators import related


def _edges(spark, sets):
    rows = [(f"n{x}", "ORG", f"d{i:04d}") for i, entities in enumerate(sets) for x in sorted(entities)]
    return spark.createDataFrame(rows, "name string, category string, doc_id string"), rows


def test_equals_all_pairs(spark):
    draw = random.Random(5)
    sets = [set(draw.choices(range(30), k=draw.randint(1, 14))) for _ in range(250)]
    sets += [set(range(30)) - {i} for i in range(20)] + [{0, 1}] * 15 + [{50 + i, i} for i in range(20)] + [{99}]
    edges, rows = _edges(spark, sets)
    graph_edges = pd.DataFrame(rows, columns=["name", "category", "doc_id"])
    con = duckdb.connect()
    con.register("graph_edges", graph_edges)
    got = sorted(tuple(r) for r in related.related_documents(edges).collect())
    assert got == sorted(con.execute(related.RELATED_DOCUMENTS_SQL).fetchall())


def test_common_entities_do_not_pair_all_documents(spark, monkeypatch):
    n, sizes = 400, []

    def stored(df, name):
        table = kept(df, name)
        sizes.append(table.count())
        return table

    kept = related.stored
    monkeypatch.setattr(related, "stored", stored)
    edges, _ = _edges(spark, [{-1, -2, i} for i in range(n)])
    rows = related.related_documents(edges).where("doc_id = 'd0003'").orderBy("rank").collect()
    assert [r.other_doc_id for r in rows] == [f"d{i:04d}" for i in range(11) if i != 3]
    assert max(sizes) <= 10 * n
