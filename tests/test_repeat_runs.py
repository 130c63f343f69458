"""Jobs that keep a store: run again, interrupted, and over tables of several files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object, parse_object
from textflow.operators.components import smallest_reachable
from textflow.operators.messages import late_records
from textflow.plans import entity_jobs, graph_jobs
from textflow.sources.tables import changed_since
from textflow.streaming import jobs as stream_jobs


def test_graph_merged_again_has_nothing_new(spark, sf01, scratch):
    first = graph_jobs.graph_merge_job(spark, sf01, scratch)
    assert first.where("is_new").count() > 0
    again = graph_jobs.graph_merge_job(spark, sf01, scratch)
    assert again.where("is_new").count() == 0 and again.count() == first.count()


def test_entity_runs_take_each_block_once(spark, scratch):
    # Made-up blocks.
    schema = "block_id string, doc_id string, text string, processed string"
    blocks = spark.createDataFrame([("b1", "d", "Ann met Bob", "false"), ("b2", "d", "Bob", "true")], schema)
    extract = entity_jobs.gazetteer_extractor(
        spark.createDataFrame([("Ann", "PERSON"), ("Bob", "PERSON")], "name string, category string"))
    # A run that stopped while it wrote its snapshot or its flags leaves only this behind.
    for table in ("snapshots", "processed"):
        half = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch}/{table}/batch_id=1/_temporary")
        half.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(half)
    assert entity_jobs.run_entities(spark, blocks, scratch, extract).count() == 2
    assert entity_jobs.run_entities(spark, blocks, scratch, extract).count() == 0
    more = blocks.union(spark.createDataFrame([("b3", "e", "Ann", "false")], schema))
    assert [r.block_id for r in entity_jobs.run_entities(spark, more, scratch, extract).collect()] == ["b3"]
    assert entity_jobs.run_entities(spark, more, scratch, extract).count() == 0


def test_streams_read_tables_of_several_files(spark, sf01, scratch):
    table = f"{scratch}/topic_records.parquet"
    spark.read.parquet(f"{sf01}/topic_records.parquet").repartition(3).write.parquet(table)
    one = stream_jobs.live_entity_counts(spark, f"{sf01}/topic_records.parquet", f"{scratch}/one")
    several = stream_jobs.live_entity_counts(spark, table, f"{scratch}/several")
    assert dict(several.dtypes)["window_start"] == "timestamp_ntz"
    assert sorted(map(str, one.collect())) == sorted(map(str, several.collect())) != []


@pytest.mark.parametrize("text, readable", [
    ('{"id":"a"}', True), (' {"id":"a"}\n', True), ('{"id":"a"} {"b":2}', False), ('{"id":"a"} x}', False),
    ('{"id":"a"},{"b":2}', False), ('{"id":"a"', False), ('["a"]', False), ("", False),
])
def test_message_is_one_object(spark, text, readable):
    row = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert row.select(parse_object(F.col("value")).isNotNull()).first()[0] is readable


def test_null_scores_are_written(spark):
    fields = {"polarity": F.lit(None).cast("double"), "subjectivity": F.lit(0.5)}
    row = spark.range(1).select(encode_object(keep_nulls=True, **fields), encode_object(**fields)).first()
    assert tuple(row) == ('{"polarity":null,"subjectivity":0.5}', '{"subjectivity":0.5}')


def test_session_time_zone_changes_nothing(spark):
    # New York turns its clocks forward between these two times.
    rows = [("t", 0, 0, dt.datetime(2026, 3, 8, 4)), ("t", 0, 1, dt.datetime(2026, 3, 8, 1))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.lag_seconds for r in late_records(records).collect()] == [10800.0]
            assert changed_since(records, "ts", dt.datetime(2026, 3, 8, 2, 30)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)] + [(139, 100), (7, 7)]
    found = smallest_reachable(spark.createDataFrame(chain + star, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == (
        {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)})
