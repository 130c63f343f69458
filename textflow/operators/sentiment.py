"""Lexicon sentiment: polarity in [-1, 1] and subjectivity in [0, 1] per text.

Tokens are lower-cased runs of letters and digits. A token that equals a lexicon word
contributes the word's weights; polarity is multiplied by -0.5 when the previous
token is 'not', 'no' or 'never'. Scores are means over matched tokens, (0.0, 0.0)
without a match, and null for null text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.text import NEGATIONS, TERM, terms
from textflow.operators.common import BROADCAST_MAX_ROWS, sized_broadcast, strip

NEGATION_FACTOR = -0.5


def lexicon_weights(lexicon: DataFrame) -> DataFrame:
    """One row per word (trimmed, lower-cased) with its senses' mean weights."""
    return (
        lexicon.select(F.lower(strip(F.col("word"))).alias("word"), "polarity", "subjectivity")
        .groupBy("word")
        .agg(F.avg("polarity").alias("w_pol"), F.avg("subjectivity").alias("w_subj"))
    )


def score_texts(df: DataFrame, text_col: str, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """``keys``, polarity, subjectivity and n_matched for every row of ``df``.

    Each text's tokens are exploded with their negation mark and joined to the
    lexicon (broadcast after a size check); a text without tokens keeps one row so it
    still gets its (0.0, 0.0) or null score. The per-row aggregation groups on the
    row's keys, which the caller should have partitioned on, so it adds no shuffle.
    """
    weights = sized_broadcast(lexicon_weights(lexicon))
    # Tokens are computed once in their own projection; the previous-token array is
    # the same array shifted by one, so no per-token lambda re-evaluates the regex.
    toks = df.select(*keys, F.col(text_col).isNull().alias("_null"), terms(F.col(text_col)).alias("_toks"))
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice("_toks", 1, F.greatest(F.size("_toks") - 1, F.lit(0))))
    rows = toks.select(*keys, "_null", F.explode_outer(F.arrays_zip(F.col("_toks").alias("tok"), prev.alias("prev"))).alias("t"))
    rows = rows.select(*keys, "_null", F.col("t.tok").alias("tok"),
                       F.coalesce(F.col("t.prev").isin(NEGATIONS), F.lit(False)).alias("neg"))
    hit = rows.join(weights, F.col("tok") == F.col("word"), "left")
    pol = F.col("w_pol") * F.when(F.col("neg"), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    agg = hit.groupBy(*keys).agg(
        F.max("_null").alias("_null"),
        F.avg(pol).alias("_pol"),
        F.avg("w_subj").alias("_subj"),
        F.count("word").alias("n_matched"),
    )
    return agg.select(
        *keys,
        F.when(~F.col("_null"), F.coalesce("_pol", F.lit(0.0))).alias("polarity"),
        F.when(~F.col("_null"), F.coalesce("_subj", F.lit(0.0))).alias("subjectivity"),
        F.when(~F.col("_null"), F.col("n_matched").cast("int")).otherwise(F.lit(0)).alias("n_matched"),
    )


def register_text_classification(
    spark: SparkSession, lexicon: DataFrame, name: str = "text_classification", max_words: int = 200_000
) -> str:
    """Register ``name(text)`` as a SQL function returning struct<polarity, subjectivity>.

    The lexicon's words and mean weights become a map literal inside the function,
    so the call is a native expression in both SQL and the DataFrame API. The lexicon
    is a bounded word list; a larger one is refused here and should be scored
    with ``score_texts``, which joins instead.
    """
    weights = lexicon_weights(lexicon)
    n = weights.limit(max_words + 1).count()
    if n > max_words:
        raise ValueError(f"lexicon has more than {max_words} words; use score_texts")
    pairs = weights.where(F.col("word").isNotNull()).withColumn("bucket", F.hash("word")).orderBy("word").collect()

    def lit(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    # A lookup in a map passes over all its keys, so words are dealt over many small maps by their hash.
    kind = "MAP<STRING, STRUCT<p: DOUBLE, s: DOUBLE>>"
    buckets = [[] for _ in range(len(pairs) // 4 + 1)]
    for r in pairs:
        buckets[r.bucket % len(buckets)].append(f"{lit(r.word)}, named_struct('p', {float(r.w_pol)!r}D, 's', {float(r.w_subj)!r}D)")
    maps = ", ".join(f"map({', '.join(b)})" if b else f"CAST(map() AS {kind})" for b in buckets)
    lex = f"array({maps})[pmod(hash(t), {len(buckets)})]"
    negs = ", ".join(lit(w) for w in NEGATIONS)
    term = TERM.replace("\\", "\\\\")
    scores = f"{name}_tokens"
    # The matches are bound as ``h``, so that they are looked up once for all that is made of them.
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {scores}(toks ARRAY<STRING>)
        RETURNS STRUCT<polarity: DOUBLE, subjectivity: DOUBLE>
        RETURN transform(array(filter(transform(toks, (t, i) -> named_struct(
                    'w', try_element_at({lex}, t),
                    'neg', i > 0 AND toks[i - 1] IN ({negs}))), x -> x.w IS NOT NULL)),
                 h -> CASE WHEN size(h) = 0 THEN named_struct('polarity', 0.0D, 'subjectivity', 0.0D)
                 ELSE named_struct(
                   'polarity', aggregate(h, 0.0D, (a, x) -> a + x.w.p * IF(x.neg, {NEGATION_FACTOR}D, 1.0D)) / size(h),
                   'subjectivity', aggregate(h, 0.0D, (a, x) -> a + x.w.s) / size(h)) END)[0]"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING)
        RETURNS STRUCT<polarity: DOUBLE, subjectivity: DOUBLE>
        RETURN CASE WHEN text IS NULL THEN NULL
               ELSE {scores}(transform(regexp_extract_all(text, '{term}', 0), t -> lower(t))) END"""
    )
    return name


def text_classification(text: Column, name: str = "text_classification") -> Column:
    """Call the registered SQL sentiment function from the DataFrame API."""
    return F.call_function(name, text)
