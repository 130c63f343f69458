"""Jobs over several runs: cut short, repeated, with more input, and with input in another order."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object
from textflow.plans import analysis_jobs, block_jobs, layout_jobs, upload_jobs
from textflow.schemas import BLOCKS
from textflow.sources.store import Store, updated, updates
from textflow.sources.tables import load, load_table
from textflow.streaming import jobs as streams


def rows(df):
    return sorted(map(str, df.collect()))


def write_parts(df, folder, parts):
    """The rows as files that a stream takes one after another."""
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def test_a_run_that_fails_leaves_no_trace(spark, scratch):
    store = Store(spark, scratch)
    numbers = spark.range(3)
    with store.run() as run:
        run.append("a", numbers)
    with pytest.raises(ZeroDivisionError):
        with store.run() as run:
            run.append("a", spark.range(10, 20), ["id"])
            raise ZeroDivisionError
    assert store.table("a", "id long").count() == 3
    with store.run() as run:
        assert run.append("a", spark.range(5), ["id"]).count() == 2
    assert sorted(r.id for r in store.table("a", "id long").collect()) == [0, 1, 2, 3, 4]


def test_newest_update_of_each_field_holds(spark, scratch):
    store, base = Store(spark, scratch), spark.createDataFrame([("k", 1, "a"), ("l", 2, "b")], "key string, x int, y string")
    for x, y in ((5, "old"), (None, "new")):
        with store.run() as run:
            change = updates(spark.createDataFrame([("k", x, y)], base.schema), ["key"], ["x", "y"])
            # The second change leaves x alone.
            run.append("changes", change if x else change.withColumn("x", F.lit(None).cast("struct<value:int>")))
    changes = store.table("changes", "key string, x struct<value:int>, y struct<value:string>")
    assert sorted(map(tuple, updated(base, changes, ["key"]).collect())) == [("k", 5, "new"), ("l", 2, "b")]


def test_results_are_written_back_once(spark, sf01, scratch):
    store, blocks = Store(spark, scratch), load(spark, sf01, "doc_blocks")
    lists = load(spark, sf01, "gazetteer"), load(spark, sf01, "lexicon")
    half = F.crc32(F.col("block_id").cast("binary")) % 2 == 0
    analysis_jobs.write_back_results(store, blocks.where(half), *lists)
    whole = rows(analysis_jobs.write_back_results(store, blocks, *lists))
    assert store.last() == 2
    assert rows(analysis_jobs.write_back_results(store, blocks, *lists)) == whole and store.last() == 2
    assert rows(analysis_jobs.write_back_results_job(spark, sf01)) == whole


def test_uploads_taken_in_again_add_nothing(spark, sf01, scratch):
    first = rows(analysis_jobs.upload_to_graph_job(spark, sf01, scratch))
    sizes = {name: spark.read.parquet(f"{scratch}/{name}").count() for name in ("blocks", "edges", "entities", "topics")}
    assert first and min(sizes.values()) > 0
    assert rows(analysis_jobs.upload_to_graph_job(spark, sf01, scratch)) == first
    assert sizes == {name: spark.read.parquet(f"{scratch}/{name}").count() for name in sizes}


def test_stores_keep_old_rows_and_take_none_twice(spark, sf01, scratch):
    regions = load(spark, sf01, "layout_regions")
    some = F.crc32(F.col("doc_id").cast("binary")) % 2 == 0
    store = Store(spark, f"{scratch}/layout")
    for part in (regions.where(some), regions, regions):
        stored = layout_jobs.load_layout_blocks(store, part)
    assert rows(stored) == rows(layout_jobs.layout_to_blocks_job(spark, sf01))

    upload_jobs.ingest_uploads_job(spark, sf01, f"{scratch}/uploads")
    n = spark.read.parquet(f"{scratch}/uploads/files").count()
    upload_jobs.ingest_uploads_job(spark, sf01, f"{scratch}/uploads")
    assert spark.read.parquet(f"{scratch}/uploads/files").count() == n > 0

    blocks = block_jobs.conform_blocks_job(spark, sf01)
    load_table(blocks.limit(50), f"{scratch}/blocks", BLOCKS, ["block_id"])
    for _ in range(2):
        assert load_table(blocks, f"{scratch}/blocks", BLOCKS, ["block_id"]).count() == blocks.count()


def test_article_stream_in_several_batches(spark, sf01, scratch):
    pages = load(spark, sf01, "news_pages")
    third = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3))
    write_parts(pages, f"{scratch}/pages", [third == i for i in range(3)])
    several = streams.article_fanout(spark, f"{scratch}/pages", f"{scratch}/store", max_files=1)
    assert rows(several) == rows(streams.article_fanout_job(spark, sf01)) != []


def test_stream_runs_end_between_batches(spark, sf01, scratch):
    log, lexicon = load(spark, sf01, "topic_records"), load(spark, sf01, "lexicon")
    third = F.pmod(F.col("offset"), F.lit(3))
    write_parts(log, f"{scratch}/log", [third == i for i in range(3)])
    begun = streams.sentiment_stream(spark, f"{scratch}/log", lexicon, f"{scratch}/store", max_files=1, max_seconds=-1)
    assert begun.count() == 0  # no time for even one batch
    streams.sentiment_stream(spark, f"{scratch}/log", lexicon, f"{scratch}/store", max_files=1, max_seconds=0.5)
    done = streams.sentiment_stream(spark, f"{scratch}/log", lexicon, f"{scratch}/store", max_files=1)
    assert rows(done) == rows(streams.sentiment_stream_job(spark, sf01)) != []


def message(topic, offset, minute, **fields):
    return topic, 0, offset, dt.datetime(2026, 3, 1, 0, minute), None, json.dumps(fields).encode()


def test_waiting_times_in_any_order(spark, scratch):
    # Made-up messages: the announcement that counts for "a" comes last.
    found = {"entity": "Ann", "category": "PERSON"}
    log = [
        message("ner-finished", 1, 9, docID="a", **found), message("ner-finished", 2, 5, docID="a", **found),
        message("ner-finished", 3, 1, docID="a", **found), message("new-document", 1, 7, docId="a"),
        message("new-document", 2, 3, docId="b"), message("ner-finished", 4, 2, docID="b", **found),
        message("ner-finished", 5, 8, docID="c", **found), message("new-document", 3, 2, docID="d"),
        message("new-document", 4, 4, docId="a"),
    ]
    schema = "topic string, partition int, offset bigint, ts timestamp_ntz, key binary, value binary"
    wanted = [("a", log[8][3], log[1][3], 60.0), ("b", log[4][3], None, None)]
    for name, order in (("forth", log), ("back", log[::-1])):
        for row in order:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 4).parquet(f"{scratch}/{name}")
        result = streams.entity_wait_stream(spark, stream, f"{scratch}/{name}-store")
        assert sorted(map(tuple, result.collect())) == wanted
    rejects = spark.read.parquet(f"{scratch}/back-store/rejects")
    assert [(r.topic, r.error) for r in rejects.collect()] == [("new-document", "missing field")]


def test_files_are_taken_in_once(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    os.mkdir(folder)
    wanted = []
    for names in ([("a.PDF", b"one"), ("b.c.png", b""), ("notes.txt", b"no")], [("d.jpeg", b"one"), ("e.pdf", b"")]):
        for name, content in names:
            with open(f"{folder}/{name}", "wb") as file:
                file.write(content)
            stem, suffix = name.rsplit(".", 1)
            if suffix != "txt":
                wanted.append((stem, "pdf" if suffix.lower() == "pdf" else "image", len(content), hashlib.sha256(content).hexdigest()))
        found = streams.take_in_files(spark, folder, store)
        assert sorted(map(tuple, found.collect())) == sorted(wanted)
    announced = spark.read.parquet(f"{store}/topics").unionByName(spark.read.parquet(f"{store}/empty/topics"))
    values = sorted(json.loads(bytes(r.value))["filename"] for r in announced.collect())
    assert values == ["a.PDF", "b.c.png", "d.jpeg", "e.pdf"]


def test_encoded_fields_read_back(spark):
    row = spark.range(1).select(encode_object(docId=F.lit('a"b')).alias("value")).first()
    assert json.loads(row.value) == {"docId": 'a"b'}
