"""Search over block text: a term index, BM25 ranking, and an index that is kept for later searches."""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.functions.text import terms
from textflow.session import stored
from textflow.sources.store import Store

K1 = 1.2
B = 0.75


def term_index(blocks: DataFrame, fields=("text", "type"), key: str = "block_id") -> DataFrame:
    """(field, term, block_id, tf) for every term of every indexed field.

    ``blocks`` should be one row per block and partitioned on the key; the count per
    (field, term, key) then reuses that partitioning and adds no shuffle.
    """
    parts = [
        blocks.select(F.lit(f).alias("field"), F.explode(terms(F.col(f))).alias("term"), key)
        for f in fields
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("field", "term", key).agg(F.count(F.lit(1)).alias("tf"))


def query_terms(query: str) -> list[str]:
    """The distinct lower-cased terms of a query, in order."""
    return sorted({t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", query)})


def bm25_top(blocks: DataFrame, query: str, k: int = 10, key: str = "block_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best blocks for ``query`` by BM25 (k1 = 1.2, b = 0.75), ties by key.

    Each block is reduced in one pass to its length and the counts of the query's
    terms; corpus statistics are one global aggregate of those small rows, and the
    final ranking is a top-k that keeps only ``k`` rows per task.
    """
    q_terms = query_terms(query)
    if not q_terms:
        return blocks.sparkSession.createDataFrame([], f"rank int, {key} string, score double")
    toks = blocks.select(key, F.coalesce(terms(F.col(text_col)), F.array().cast("array<string>")).alias("_t"))
    per_block = toks.select(
        key, F.size("_t").alias("dl"),
        *[(F.size("_t") - F.size(F.array_remove("_t", t))).alias(f"f{i}") for i, t in enumerate(q_terms)],
    )
    corpus = per_block.agg(F.count(F.lit(1)).alias("N"), F.avg("dl").alias("avgdl"), *_containing(q_terms))
    return _best(per_block, corpus, q_terms, k, key)


def _containing(q_terms: list[str]) -> list[Column]:
    return [F.count(F.when(F.col(f"f{i}") > 0, 1)).alias(f"n{i}") for i in range(len(q_terms))]


def _best(per_block: DataFrame, corpus: DataFrame, q_terms: list[str], k: int, key: str) -> DataFrame:
    """The ``k`` best of blocks with length ``dl`` and term counts ``f0``, ``f1`` and so on."""
    scored = per_block.where(F.greatest(*[F.col(f"f{i}") for i in range(len(q_terms))], F.lit(0)) > 0).crossJoin(F.broadcast(corpus))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avgdl"))
    score = F.lit(0.0)
    for i in range(len(q_terms)):
        f, n = F.col(f"f{i}"), F.col(f"n{i}")
        idf = F.log(F.lit(1.0) + (F.col("N") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        score = score + F.when(f > 0, idf * f * F.lit(K1 + 1) / (f + norm)).otherwise(F.lit(0.0))
    top = scored.select(key, score.alias("score")).orderBy(F.desc("score"), key).limit(k)
    order = Window.orderBy(F.desc("score"), key)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "score")


class SearchIndex:
    """Posting lists of block texts in a store, so that a search reads no text.

    Postings are sorted by term over the files of a run; a search passes over all files and
    row groups without its terms. ``refresh`` indexes only texts that are new or have changed.
    Postings of texts that changed or went away stay in their files; they are listed as gone
    and left out when read. Blocks without an id are not indexed.
    """

    TEXTS = "block_id string, digest string, dl int"
    GONE = "block_id string, dl int"
    POSTINGS = "term string, block_id string, tf int, dl int"
    TOTALS = "n_blocks long, n_terms long"

    def __init__(self, store: Store):
        self.store = store

    def _live(self, name: str, schema: str) -> DataFrame:
        gone = self.store.table("gone", self.GONE).groupBy("block_id").agg(F.max("batch_id").alias("gone_in"))
        rows = self.store.table(name, schema).join(gone, "block_id", "left")
        return rows.where("gone_in IS NULL OR batch_id >= gone_in").drop("gone_in")

    def refresh(self, blocks: DataFrame) -> None:
        """Bring the index to the texts of ``blocks``, which has one row for each ``block_id``."""
        text = F.coalesce("text", F.lit(""))
        words = F.array_sort(terms(F.col("text")))
        # The texts are read once; what is kept of them are their terms in order, so that equal ones stand together.
        now = stored(blocks.where("block_id IS NOT NULL").select("block_id", text.alias("text")).select(
            "block_id", F.sha2("text", 256).alias("digest"), words.alias("terms")), "indexed-texts")
        same = ["block_id", "digest"]
        with self.store.run() as run:
            new, gone = now, None
            if run.number > 1:
                known = self._live("texts", self.TEXTS)
                new = now.join(known, same, "left_anti")
                gone = known.join(now.select(*same), same, "left_anti").select("block_id", "dl")
            texts = run.append("texts", new.select(*same, F.size("terms").alias("dl")))
            gone = run.append("gone", texts.select("block_id", "dl").limit(0) if gone is None else gone)
            # The count of a term is the distance from its first place to the next term's.
            places = F.filter(F.sequence(F.lit(0), F.size("terms")), lambda i: (i == 0) | (i == F.size("terms")) | (
                F.get("terms", i) != F.get("terms", i - 1)))
            counts = new.where(F.size("terms") > 0).select("block_id", "terms", F.size("terms").alias("dl"), places.alias("at")).select(
                "block_id", "dl", F.inline(F.transform(F.slice("at", F.lit(1), F.size("at") - 1), lambda i, n: F.struct(
                    F.get("terms", i).alias("term"), (F.get("at", n + 1) - i).alias("tf")))))
            # A term that every block holds is dealt over several files, as blocks are part of the order.
            run.append("postings", counts.select("term", "block_id", "tf", "dl").repartitionByRange(
                "term", "block_id").sortWithinPartitions("term", "block_id"))
            change = texts.select("dl", F.lit(1).alias("sign")).unionByName(gone.select("dl", F.lit(-1).alias("sign")))
            run.append("totals", change.agg(
                F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("n_blocks"),
                F.coalesce(F.sum(F.col("sign") * F.col("dl")), F.lit(0)).cast("long").alias("n_terms")))

    def search(self, query: str, k: int = 10) -> DataFrame:
        """The ``k`` best blocks, as ``bm25_top`` finds them in the indexed texts."""
        q_terms = query_terms(query)
        if not q_terms:
            return self.store.spark.createDataFrame([], "rank int, block_id string, score double")
        found = self._live("postings", self.POSTINGS).where(F.col("term").isin(q_terms))
        per_block = found.groupBy("block_id", "dl").agg(*[
            F.coalesce(F.max(F.when(F.col("term") == t, F.col("tf"))), F.lit(0)).alias(f"f{i}") for i, t in enumerate(q_terms)])
        totals = self.store.table("totals", self.TOTALS).agg(
            F.sum("n_blocks").alias("N"), F.try_divide(F.sum("n_terms"), F.sum("n_blocks")).alias("avgdl"))
        corpus = totals.crossJoin(per_block.agg(*_containing(q_terms)))
        return _best(per_block, corpus, q_terms, k, "block_id")
