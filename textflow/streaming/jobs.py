"""Streaming jobs: sentiment scoring, graph folding, uploads, articles, counts and replays.

Every job reads its input as a file stream from the earliest record and processes
micro-batches with ``foreachBatch``. Each batch writes into folders named by its
batch id, overwriting them on a replay, so a failure between writes never duplicates
or loses output. Results that span batches are stored as per-batch partial
aggregates and combined when read, so they do not depend on how the stream was cut
into batches and no state grows inside the stream for late records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.messages import encode_object
from textflow.operators import graph as G
from textflow.operators import layout as L
from textflow.operators import news as N
from textflow.operators import sentiment as S
from textflow.operators.messages import reject_rows, split_rejects, valid_mentions, with_fields
from textflow.plans.news_jobs import LISTING_URL
from textflow.plans.sql_common import MESSAGES, VALID_MENTIONS
from textflow.session import new_run_dir, path_exists
from textflow.sources.files import empty_files, stream_files
from textflow.sources.store import Run, Store
from textflow.sources.tables import append_table, load, table_path
from textflow.sources.topics import read_topic, stream_table, to_records, write_topic
from textflow.streaming.runner import drain


def _folder(spark: SparkSession, location: str, schema: str) -> DataFrame:
    if path_exists(spark, location):
        return spark.read.parquet(location)
    return spark.createDataFrame([], schema)


def _others(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows of earlier batches only, so a replayed batch is judged as if first seen."""
    return df.where(F.col("batch_id") != batch_id) if "batch_id" in df.columns else df


# --- sentiment --------------------------------------------------------------------


def score_messages(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Valid sentiment-ready messages of a batch with their scores."""
    msgs = with_fields(batch, ["id", "content"], ["id"]).where("valid").select("partition", "offset", "id", "content")
    scores = S.score_texts(msgs, "content", ["partition", "offset"], lexicon)
    return msgs.join(scores, ["partition", "offset"]).select("partition", "offset", "id", "polarity", "subjectivity")


def sentiment_stream(
    spark: SparkSession, source: str, lexicon: DataFrame, store: str, max_files: int | None = None, max_seconds: float | None = None,
) -> DataFrame:
    """Score every sentiment-ready message and publish one result per message, keyed by id.

    With ``max_seconds``, the run ends between two batches of ``max_files`` files and a later one
    goes on from there. Returns all results so far.
    """
    kept = Store(spark, store)

    def process(batch: DataFrame, run: Run) -> None:
        batch = batch.persist()
        run.append("rejects", reject_rows(split_rejects(batch, ["id"]), "sentiment_stream"))
        written = run.append("results", score_messages(batch, lexicon))
        out = written.select(
            F.col("id").alias("key"),
            encode_object(keep_nulls=True, polarity=F.col("polarity"), subjectivity=F.col("subjectivity")).alias("value"),
        )
        run.publish(to_records(out, "sentiment-finished", key="key"))
        batch.unpersist()

    stream = read_topic(spark, source, topic="sentiment-ready", stream=True, max_files_per_trigger=max_files)
    drain(stream, f"{store}/checkpoint", kept.each_batch(process), max_seconds=max_seconds)
    return kept.table("results", "partition int, offset bigint, id string, polarity double, subjectivity double").drop("batch_id")


def sentiment_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Lexicon polarity and subjectivity of every sentiment-ready message, by stream."""
    store = store or new_run_dir(spark, "sentiment-stream")
    return sentiment_stream(spark, table_path(tables_dir, "topic_records"), load(spark, tables_dir, "lexicon"), store)


# --- graph ------------------------------------------------------------------------


def graph_stream(spark: SparkSession, source: str, stored: DataFrame, store: str) -> DataFrame:
    """Fold mention messages into the graph; returns the edges added, first seen and counted."""
    stored_e = stored.select(*G.EDGE).distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        split = split_rejects(batch, ["docID", "entity", "category"])
        append_table(reject_rows(split, "graph_stream"), f"{store}/rejects", batch_id=batch_id)
        m = valid_mentions(batch).select(F.col("entity").alias("name"), "category", "doc_id", "ts")
        added = m.join(stored_e, G.EDGE, "left_anti").groupBy(*G.EDGE).agg(
            F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_messages"))
        append_table(added, f"{store}/added", batch_id=batch_id)
        earlier = _others(_folder(spark, f"{store}/edges", "name string, category string, doc_id string"), batch_id)
        new_edges = spark.read.parquet(f"{store}/added/batch_id={batch_id}").select(*G.EDGE).join(
            earlier.select(*G.EDGE), G.EDGE, "left_anti")
        append_table(new_edges, f"{store}/edges", batch_id=batch_id)
        known = stored_e.unionByName(earlier.select(*G.EDGE))
        entities, documents = G.new_nodes(known, spark.read.parquet(f"{store}/edges/batch_id={batch_id}"))
        append_table(entities, f"{store}/entities", batch_id=batch_id)
        append_table(documents, f"{store}/documents", batch_id=batch_id)
        batch.unpersist()

    stream = read_topic(spark, source, topic="ner-finished", stream=True)
    drain(stream, f"{store}/checkpoint", process)
    added = _folder(spark, f"{store}/added", "name string, category string, doc_id string, first_ts timestamp_ntz, n_messages bigint")
    return added.groupBy(*G.EDGE).agg(F.min("first_ts").alias("first_ts"), F.sum("n_messages").alias("n_messages"))


def graph_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Edges that the mention stream adds to the stored graph."""
    store = store or new_run_dir(spark, "graph-stream")
    return graph_stream(spark, table_path(tables_dir, "topic_records"), load(spark, tables_dir, "graph_edges"), store)


def live_entity_counts(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Hourly mention counts per entity, with distinct documents, over the mention stream.

    Each batch stores its counts per (hour, entity, category, document); reading sums
    them, so late records land in their own hour and nothing is dropped.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        m = valid_mentions(batch)
        # Taken off the unzoned time itself, so the session's time zone plays no part.
        hour = F.expr("ts - make_dt_interval(0, 0, minute(ts), extract(SECOND FROM ts))")
        part = m.groupBy(hour.alias("window_start"), "entity", "category", "doc_id").agg(
            F.count(F.lit(1)).alias("n"))
        append_table(part, f"{store}/partials", batch_id=batch_id)

    stream = read_topic(spark, source, topic="ner-finished", stream=True)
    drain(stream, f"{store}/checkpoint", process)
    parts = _folder(spark, f"{store}/partials", "window_start timestamp_ntz, entity string, category string, doc_id string, n bigint")
    per_doc = parts.groupBy("window_start", "entity", "category", "doc_id").agg(F.sum("n").alias("n"))
    return per_doc.groupBy("window_start", "entity", "category").agg(
        F.sum("n").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_docs"))


def live_entity_counts_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Running hourly mention counts per entity from the mention stream."""
    store = store or new_run_dir(spark, "live-counts")
    return live_entity_counts(spark, table_path(tables_dir, "topic_records"), store)


def entity_first_seen(spark: SparkSession, source: str, store: str) -> DataFrame:
    """First report of each entity, kept as running state of a streaming aggregation.

    The state is one row per entity (its earliest (ts, partition, offset, document)
    and its message count), kept by Spark's state store in the checkpoint. Every batch
    emits the entities it changed; reading takes each entity's latest state.
    """
    m = valid_mentions(read_topic(spark, source, topic="ner-finished", stream=True))
    state = m.groupBy("entity", "category").agg(
        F.min(F.struct("ts", "partition", "offset", "doc_id")).alias("first"),
        F.count(F.lit(1)).alias("n_messages"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        append_table(batch, f"{store}/updates", batch_id=batch_id)

    drain(state, f"{store}/checkpoint", process, output_mode="update")
    ups = _folder(spark, f"{store}/updates",
                  "entity string, category string, first struct<ts:timestamp_ntz,partition:int,offset:bigint,doc_id:string>, n_messages bigint")
    latest = ups.groupBy("entity", "category").agg(F.min("first").alias("first"), F.max("n_messages").alias("n_messages"))
    return latest.select("entity", "category", F.col("first.ts").alias("first_ts"),
                         F.col("first.doc_id").alias("first_doc_id"), "n_messages")


def entity_first_seen_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """When and where each entity was first reported by the mention stream."""
    store = store or new_run_dir(spark, "first-seen")
    return entity_first_seen(spark, table_path(tables_dir, "topic_records"), store)


def dedupe_replayed(spark: SparkSession, source: str, store: str) -> DataFrame:
    """The kept copy of each replayed payload per topic, as running state of a stream.

    Copies are grouped on a SHA-256 digest and length of the value bytes; the state
    per group is its earliest (ts, partition, offset) and its size.
    """
    records = read_topic(spark, source, stream=True).where(F.col("value").isNotNull())
    state = records.groupBy("topic", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("len")).agg(
        F.min(F.struct("ts", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("n_copies"))

    def process(batch: DataFrame, batch_id: int) -> None:
        append_table(batch, f"{store}/updates", batch_id=batch_id)

    drain(state, f"{store}/checkpoint", process, output_mode="update")
    ups = _folder(spark, f"{store}/updates",
                  "topic string, digest string, len int, first struct<ts:timestamp_ntz,partition:int,offset:bigint>, n_copies bigint")
    latest = ups.groupBy("topic", "digest", "len").agg(F.min("first").alias("first"), F.max("n_copies").alias("n_copies"))
    return latest.select("topic", "first.partition", "first.offset", "first.ts", "n_copies")


def dedupe_replayed_messages_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The first copy of each payload published more than once, with the copy count."""
    store = store or new_run_dir(spark, "dedupe")
    return dedupe_replayed(spark, table_path(tables_dir, "topic_records"), store)


# --- uploads ----------------------------------------------------------------------


def upload_stream(spark: SparkSession, source: str, regions: DataFrame, store: str) -> DataFrame:
    """For each announced document, store its confident regions as blocks once and announce completion."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        split = split_rejects(batch, ["docId"])
        append_table(reject_rows(split, "upload_stream"), f"{store}/rejects", batch_id=batch_id)
        msgs = with_fields(batch, ["docId"]).where("valid").select(F.col("docId").alias("doc_id"))
        append_table(msgs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")), f"{store}/announced", batch_id=batch_id)
        docs = msgs.distinct()
        loaded = _others(_folder(spark, f"{store}/loaded", "doc_id string"), batch_id).select("doc_id")
        fresh = docs.join(loaded, "doc_id", "left_anti")
        append_table(fresh, f"{store}/loaded", batch_id=batch_id)
        todo = spark.read.parquet(f"{store}/loaded/batch_id={batch_id}").select("doc_id")
        blocks = L.to_blocks(regions.join(todo, "doc_id", "left_semi"))
        append_table(blocks, f"{store}/blocks", batch_id=batch_id)
        done = todo.select(encode_object(docId=F.col("doc_id")).alias("value"))
        write_topic(to_records(done, "processed-document"), f"{store}/topics", batch_id=batch_id)
        batch.unpersist()

    stream = read_topic(spark, source, topic="new-document", stream=True)
    drain(stream, f"{store}/checkpoint", process)
    announced = _folder(spark, f"{store}/announced", "doc_id string, n bigint").groupBy("doc_id").agg(
        F.sum("n").cast("bigint").alias("n_messages"))
    blocks = _folder(spark, f"{store}/blocks", "doc_id string, page_no int").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.countDistinct("page_no").alias("n_pages"))
    return announced.join(blocks, "doc_id", "left").select(
        "doc_id", "n_messages",
        F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
    )


def upload_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Blocks stored per document announced on the new-document stream."""
    store = store or new_run_dir(spark, "upload-stream")
    return upload_stream(spark, table_path(tables_dir, "topic_records"), load(spark, tables_dir, "layout_regions"), store)


# --- articles ---------------------------------------------------------------------


def article_fanout(spark: SparkSession, source: str, store: str, max_files: int | None = None,
                   max_seconds: float | None = None) -> DataFrame:
    """Send each article to the articles table and the sentiment topic under one id.

    Fetched pages arrive as a stream. Each batch parses its own pages and adds the articles
    that are new or changed; the result is each article's newest version, however the
    pages were cut into batches.
    """
    kept = Store(spark, store)
    stream = stream_table(spark, source, "url string, fetched_at timestamp_ntz, status int, html string", max_files)
    drain(stream, f"{store}/checkpoint", kept.each_batch(
        lambda batch, run: N.collect_articles(kept, run, batch, LISTING_URL)), max_seconds=max_seconds)
    return N.articles(kept).where("resolved and body is not null").select("link", "article_id", F.col("body").alias("content"))


def article_fanout_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Articles sent to the table and the sentiment topic by the page stream."""
    return article_fanout(spark, table_path(tables_dir, "news_pages"), store or new_run_dir(spark, "article-fanout"))


# --- files and waiting times --------------------------------------------------------

INTAKE = "doc_id string, kind string, n_bytes bigint, digest string"


def take_in_files(spark: SparkSession, folder: str, store: str, max_files: int | None = None,
                  max_seconds: float | None = None) -> DataFrame:
    """One row for each file of a folder, with its kind, size and SHA-256, announced once for layout analysis.

    The name before the last dot is the document's id, what follows it the kind. Files of other
    kinds are left where they are. A later run takes only files that have arrived since.
    """
    kept = Store(spark, store)

    def add(files: DataFrame, run: Run) -> None:
        name = F.element_at(F.split("path", "/"), -1)
        suffix = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
        kind = F.when(suffix == "pdf", F.lit("pdf")).when(suffix.isin("png", "jpeg"), F.lit("image"))
        rows = files.select(
            F.regexp_replace(name, r"\.[^.]*$", "").alias("doc_id"), kind.alias("kind"),
            F.col("length").alias("n_bytes"), F.sha2("content", 256).alias("digest"), name.alias("filename")).where("kind is not null")
        added = run.append("files", rows, ["filename"])
        run.publish(to_records(added.select(encode_object(filename=F.col("filename"), docId=F.col("doc_id")).alias("value")), "new-document"))

    done = drain(stream_files(spark, folder, max_files), f"{store}/checkpoint", kept.each_batch(add), max_seconds=max_seconds)
    if done:
        # The stream passes over files without content. Their runs are not the stream's.
        nothing = empty_files(spark, folder).select("path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content"))
        empty = Store(spark, f"{store}/empty")
        with empty.run() as run:
            add(nothing, run)
    found = kept.table("files", INTAKE)
    return found.unionByName(Store(spark, f"{store}/empty").table("files", INTAKE)).drop("batch_id")


_EVENTS = "doc_id string, announced boolean, ts timestamp_ntz"


def entity_wait_stream(spark: SparkSession, records: DataFrame, store: str, max_seconds: float | None = None) -> DataFrame:
    """How long each announced document waits for its first entity, from a stream of message records.

    ``records`` may come from a stored log or from a broker. Each batch keeps, for each document,
    the distinct times of its announcements and mentions; invalid messages go to the rejects.
    A late announcement can move the start of the wait back, and with it the mention that
    ends it; so times are only weighed against each other when the result is read, which
    makes the order of arrival and the cut into batches irrelevant.
    """
    kept = Store(spark, store)
    required = {"new-document": ["docId"], "ner-finished": ["docID", "entity", "category"]}

    def add(batch: DataFrame, run: Run) -> None:
        batch = batch.persist()
        events, rejects = [], []
        for topic, keys in required.items():
            own = batch.where(F.col("topic") == topic)
            valid = with_fields(own, keys).where("valid")
            events.append(valid.select(F.col(keys[0]).alias("doc_id"), F.lit(topic == "new-document").alias("announced"), "ts"))
            rejects.append(reject_rows(split_rejects(own, keys), "entity_wait_stream"))
        run.append("events", events[0].unionByName(events[1]).distinct())
        run.append("rejects", rejects[0].unionByName(rejects[1]))
        batch.unpersist()

    drain(records.where(F.col("topic").isin(*required)), f"{store}/checkpoint", kept.each_batch(add), max_seconds=max_seconds)
    events = kept.table("events", _EVENTS)
    starts = events.where("announced").groupBy("doc_id").agg(F.min("ts").alias("announced_at"))
    mentions = events.where("not announced").select("doc_id", "ts").distinct()
    first = mentions.join(starts, "doc_id").where("ts >= announced_at").groupBy("doc_id").agg(F.min("ts").alias("first_entity_at"))
    seconds = (F.col("first_entity_at") - F.col("announced_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    return starts.join(first, "doc_id", "left").select("doc_id", "announced_at", "first_entity_at", seconds.alias("wait_seconds"))


def entity_wait_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Waiting time of each announced document for its first entity, from the message log."""
    records = read_topic(spark, table_path(tables_dir, "topic_records"), stream=True)
    return entity_wait_stream(spark, records, store or new_run_dir(spark, "entity-wait"))


ENTITY_WAIT_SQL = f"""
WITH a AS (SELECT json_extract_string(v, '$.docId') AS doc_id, min(ts) AS announced_at FROM {MESSAGES}
           WHERE topic = 'new-document' AND is_obj AND json_type(v, '$.docId') = 'VARCHAR' GROUP BY 1),
f AS (SELECT a.doc_id, min(m.ts) AS t FROM a JOIN {VALID_MENTIONS} m ON a.doc_id = m.doc_id AND m.ts >= a.announced_at GROUP BY 1)
SELECT a.doc_id, announced_at, f.t AS first_entity_at, epoch_us(f.t - announced_at) / 1e6 AS wait_seconds
FROM a LEFT JOIN f ON a.doc_id = f.doc_id
"""
