"""Search jobs over the block store: the term index and BM25 top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textflow.operators.blocks import distinct_blocks
from textflow.operators.search import SearchIndex, bm25_top, term_index
from textflow.session import new_run_dir
from textflow.sources.store import Store
from textflow.sources.tables import load

SEARCH_QUERY = "halvern institute inquiry"


def term_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word terms of each block's text and type, with counts per block."""
    blocks = distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "text", "type"))
    return term_index(blocks, ("text", "type"))


def search_blocks_job(spark: SparkSession, tables_dir: str, query: str = SEARCH_QUERY, k: int = 10) -> DataFrame:
    """The ``k`` best blocks for ``query`` by BM25."""
    blocks = distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "text"))
    return bm25_top(blocks, query, k)


def search_stored_index_job(
    spark: SparkSession, tables_dir: str, query: str = SEARCH_QUERY, k: int = 10, store: str | None = None
) -> DataFrame:
    """The ``k`` best blocks for ``query``, from an index that is first brought up to date."""
    index = SearchIndex(Store(spark, store or new_run_dir(spark, "search-index")))
    index.refresh(distinct_blocks(load(spark, tables_dir, "doc_blocks").select("block_id", "text")))
    return index.search(query, k)


TERM_INDEX_SQL = r"""
WITH b AS (SELECT DISTINCT block_id, text, type FROM doc_blocks),
t AS (
  SELECT 'text' AS field, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term, block_id FROM b
  UNION ALL
  SELECT 'type' AS field, lower(unnest(regexp_extract_all(type, '[\p{L}\p{N}]+'))) AS term, block_id FROM b
)
SELECT field, term, block_id, count(*) AS tf FROM t GROUP BY field, term, block_id
"""

SEARCH_BLOCKS_SQL = r"""
WITH b AS (SELECT DISTINCT block_id, text FROM doc_blocks),
t AS (SELECT block_id,
        list_transform(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)) AS toks FROM b),
s AS (SELECT block_id, len(toks) AS dl,
        len(list_filter(toks, lambda x: x = 'halvern')) AS f1,
        len(list_filter(toks, lambda x: x = 'institute')) AS f2,
        len(list_filter(toks, lambda x: x = 'inquiry')) AS f3 FROM t),
c AS (SELECT count(*) AS n, avg(dl) AS avgdl,
        count(*) FILTER (WHERE f1 > 0) AS n1, count(*) FILTER (WHERE f2 > 0) AS n2,
        count(*) FILTER (WHERE f3 > 0) AS n3 FROM s),
sc AS (
  SELECT block_id,
    (CASE WHEN f1 > 0 THEN ln(1 + (n - n1 + 0.5) / (n1 + 0.5)) * f1 * 2.2 / (f1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END)
  + (CASE WHEN f2 > 0 THEN ln(1 + (n - n2 + 0.5) / (n2 + 0.5)) * f2 * 2.2 / (f2 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END)
  + (CASE WHEN f3 > 0 THEN ln(1 + (n - n3 + 0.5) / (n3 + 0.5)) * f3 * 2.2 / (f3 + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END)
    AS score
  FROM s, c WHERE f1 + f2 + f3 > 0
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, block_id) AS INTEGER) AS rank, block_id, score
FROM sc ORDER BY score DESC, block_id LIMIT 10
"""
