"""Sentiment jobs: block, document, entity, article and daily tone; message text tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.text import clean_social_text
from textflow.operators import blocks as B
from textflow.operators import graph as G
from textflow.operators import sentiment as S
from textflow.operators.messages import with_fields
from textflow.operators.news import build_articles
from textflow.plans.news_jobs import LISTING_URL
from textflow.plans.sql_common import DISTINCT_BLOCKS, MESSAGES, lexicon_scores
from textflow.sources.tables import load

DELIMITER = "t_end"


def _units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "doc_id", "text"))


def lexicon_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity, subjectivity and matched-token count of every block's text."""
    return S.score_texts(_units(spark, tables_dir), "text", ["block_id"], load(spark, tables_dir, "lexicon"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: blocks, scored blocks and mean block scores."""
    units = _units(spark, tables_dir)
    scores = S.score_texts(units, "text", ["block_id", "doc_id"], load(spark, tables_dir, "lexicon"))
    return scores.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count("polarity").alias("n_scored"),
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
    )


def document_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lexicon sentiment of each document over its blocks."""
    return document_scores(spark, tables_dir)


def entity_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tone of the documents each stored entity is found in."""
    docs = document_scores(spark, tables_dir).select("doc_id", "polarity", "subjectivity")
    edges = load(spark, tables_dir, "graph_edges").select(*G.EDGE).distinct()
    return edges.join(docs, "doc_id", "left").groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("polarity").alias("n_scored"),
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
    )


def sql_text_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block sentiment through the registered SQL function, as one struct."""
    name = S.register_text_classification(spark, load(spark, tables_dir, "lexicon"))
    return _units(spark, tables_dir).select("block_id", S.text_classification(F.col("text"), name).alias("sentiment"))


def _ready(spark: SparkSession, tables_dir: str, keys=("id", "content"), required=("id",)) -> DataFrame:
    records = load(spark, tables_dir, "topic_records").where(F.col("topic") == "sentiment-ready")
    return with_fields(records, list(keys), list(required))


def daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean polarity and subjectivity of distinct sentiment-ready messages per day."""
    msgs = _ready(spark, tables_dir, required=("id", "content")).where("valid")
    first = msgs.groupBy(F.sha2("value", 256).alias("_digest"), F.octet_length("value").alias("_len")).agg(
        F.min("ts").alias("ts"), F.first("content").alias("content")
    )
    keyed = first.select(F.concat_ws(":", "_digest", F.col("_len").cast("string")).alias("mid"), "ts", "content")
    scores = S.score_texts(keyed, "content", ["mid"], load(spark, tables_dir, "lexicon"))
    return keyed.join(scores, "mid").groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("polarity").alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"),
    )


def split_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each message's content between 't_end' delimiters, empty pieces dropped."""
    msgs = _ready(spark, tables_dir, keys=("content",), required=("content",)).where("valid")
    parts = msgs.select("partition", "offset", F.posexplode(F.split(F.col("content"), DELIMITER, -1)).alias("seg_no", "segment"))
    return parts.where(F.col("segment") != "").select("partition", "offset", F.col("seg_no").cast("int"), "segment")


def clean_social_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message content without links, handles, hash marks, RT markers and colons."""
    msgs = _ready(spark, tables_dir, keys=("content",), required=("content",)).where("valid")
    return msgs.select("partition", "offset", clean_social_text(F.col("content")).alias("cleaned"))


def articles_with_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article with the lexicon sentiment of its body, joined on the article id."""
    articles = build_articles(load(spark, tables_dir, "news_pages"), LISTING_URL)
    scores = S.score_texts(articles, "body", ["article_id"], load(spark, tables_dir, "lexicon"))
    return articles.join(scores, "article_id", "left").select("link", "title", "polarity", "subjectivity")


LEXICON_SENTIMENT_SQL = f"SELECT * FROM {lexicon_scores(DISTINCT_BLOCKS, 'block_id', 'text')}"

DOCUMENT_SENTIMENT_SQL = f"""
WITH s AS {lexicon_scores(DISTINCT_BLOCKS, 'block_id', 'text')}
SELECT b.doc_id, count(*) AS n_blocks, count(s.polarity) AS n_scored, avg(s.polarity) AS polarity, avg(s.subjectivity) AS subjectivity
FROM {DISTINCT_BLOCKS} b JOIN s ON b.block_id = s.block_id GROUP BY b.doc_id
"""

ENTITY_SENTIMENT_SQL = f"""
WITH s AS {lexicon_scores(DISTINCT_BLOCKS, 'block_id', 'text')},
d AS (SELECT b.doc_id, avg(s.polarity) AS polarity, avg(s.subjectivity) AS subjectivity
      FROM {DISTINCT_BLOCKS} b JOIN s ON b.block_id = s.block_id GROUP BY b.doc_id),
e AS (SELECT DISTINCT name, category, doc_id FROM graph_edges)
SELECT e.name, e.category, count(*) AS n_docs, count(d.polarity) AS n_scored,
  avg(d.polarity) AS polarity, avg(d.subjectivity) AS subjectivity
FROM e LEFT JOIN d ON e.doc_id = d.doc_id GROUP BY e.name, e.category
"""

SQL_TEXT_CLASSIFICATION_SQL = f"""
SELECT block_id, CASE WHEN polarity IS NULL THEN NULL ELSE struct_pack(polarity := polarity, subjectivity := subjectivity) END AS sentiment
FROM {lexicon_scores(DISTINCT_BLOCKS, 'block_id', 'text')}
"""

_READY = f"""(SELECT "partition", "offset", ts, value, json_extract_string(v, '$.id') AS id,
    json_extract_string(v, '$.content') AS content,
    json_type(v, '$.id') = 'VARCHAR' AS has_id, json_type(v, '$.content') = 'VARCHAR' AS has_content
  FROM {MESSAGES} WHERE topic = 'sentiment-ready' AND is_obj)"""

DAILY_SENTIMENT_SQL = f"""
WITH m AS (SELECT value, min(ts) AS ts, any_value(content) AS content FROM {_READY}
           WHERE has_id AND has_content GROUP BY value),
k AS (SELECT row_number() OVER () AS mid, ts, content FROM m),
s AS {lexicon_scores('k', 'mid', 'content')}
SELECT CAST(k.ts AS DATE) AS day, count(*) AS n_messages, avg(s.polarity) AS polarity, avg(s.subjectivity) AS subjectivity
FROM k JOIN s ON k.mid = s.mid GROUP BY 1
"""

SPLIT_SEGMENTS_SQL = f"""
WITH p AS (SELECT "partition", "offset", string_split(content, 't_end') AS parts FROM {_READY} WHERE has_content),
e AS (SELECT "partition", "offset", unnest(range(1, len(parts) + 1)) AS i, parts FROM p)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS seg_no, parts[i] AS segment FROM e WHERE parts[i] <> ''
"""

CLEAN_SOCIAL_TEXT_SQL = rf"""
SELECT "partition", "offset",
  replace(replace(replace(regexp_replace(regexp_replace(content, 'http\S+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#', ''), 'RT', ''), ':', '') AS cleaned
FROM {_READY} WHERE has_content
"""
