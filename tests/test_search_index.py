"""The stored search index against a search through the texts themselves."""

from pyspark.sql import functions as F

from textflow.operators.blocks import distinct_blocks
from textflow.operators.search import SearchIndex, bm25_top
from textflow.plans.search_jobs import SEARCH_QUERY
from textflow.sources.store import Store
from textflow.sources.tables import load

SCHEMA = "block_id string, text string"


def test_equals_a_search_through_the_texts(spark, sf01, scratch):
    blocks = distinct_blocks(load(spark, sf01, "doc_blocks").select("block_id", "text"))
    index = SearchIndex(Store(spark, scratch))
    index.refresh(blocks.where(F.crc32("block_id") % 3 > 0))
    index.refresh(blocks)
    for query in (SEARCH_QUERY, "the of and", "nowhere-to-be-found"):
        assert index.search(query).collect() == bm25_top(blocks, query).collect()
    # Only postings are read, and the terms reach the scan.
    plan = index.search(SEARCH_QUERY)._jdf.queryExecution().toString()
    assert "doc_blocks" not in plan and "In(term" in plan


def test_follows_changed_new_and_removed_texts(spark, scratch):
    index = SearchIndex(Store(spark, scratch))
    states = [
        [],
        [("a", "red fox red"), ("b", "blue Fox"), ("c", None), ("d", ""), (None, "fox")],
        [("a", "blue"), ("b", "blue Fox"), ("e", "fox fox tree")],
        [("a", "red fox red"), ("e", "fox fox tree")],
        [("a", "red fox red"), ("e", "fox fox tree")],
        [],
    ]
    for state in states:
        blocks = spark.createDataFrame(state, SCHEMA)
        index.refresh(blocks)
        for query in ("fox", "RED blue", "!"):
            assert index.search(query).collect() == bm25_top(blocks.where("block_id IS NOT NULL"), query).collect()
    added = Store(spark, scratch).table("postings", SearchIndex.POSTINGS).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in added} == {2: 4, 3: 3, 4: 2}


def test_reads_each_text_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    blocks = spark.createDataFrame([(f"b{i}", f"tree {i} tree") for i in range(50)], SCHEMA)
    SearchIndex(Store(spark, scratch)).refresh(blocks.select("block_id", F.udf(read)("text").alias("text")))
    assert reads.value == 50
