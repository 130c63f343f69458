"""Entity mentions: pattern rules, gazetteer names, wrapped names and nesting.

Offsets are 0-based code points. Everything runs as native expressions: a regular
expression's matches come from ``regexp_extract_all`` and the text between them from
``split`` with the same pattern; running sums over a window that is partitioned like
the de-duplicated blocks turn the lengths into offsets without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textflow.functions.text import ENTITY_RULES, TERM, WRAPPED_NAME_RULE, is_alnum_char
from textflow.operators.common import sized_broadcast

# What a gazetteer name is looked up by: a run of letters and digits, or one symbol.
ANCHOR = TERM + r"|[^\p{L}\p{N}\s]"
# Characters of a text in which names are looked up together.
STRETCH = 400


def regex_spans(df: DataFrame, text_col: str, pattern: str, keys: list[str]) -> DataFrame:
    """One row per match of ``pattern``: ``keys``, ``start`` and ``match``.

    Matches are found left to right, each the longest at its position, without
    overlap. ``keys`` must identify a row of ``df``.
    """
    text = F.col(text_col)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))
    rows = df.select(*keys, F.posexplode(pairs).alias("pos", "pair")).select(
        *keys, "pos", F.length("pair.gap").alias("gap"), F.col("pair.match").alias("match")
    )
    step = F.col("gap") + F.coalesce(F.length("match"), F.lit(0))
    upto = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The running sum must see every row, including the last gap, before filtering.
    with_start = rows.select(
        *keys, "match", (F.sum(step).over(upto) - F.coalesce(F.length("match"), F.lit(0))).cast("int").alias("start")
    )
    return with_start.where(F.col("match").isNotNull())


def rule_mentions(df: DataFrame, text_col: str, keys: list[str], rules=ENTITY_RULES) -> DataFrame:
    """Mentions of each ``(category, pattern)`` rule, applied independently."""
    out = None
    for category, pattern in rules:
        spans = regex_spans(df, text_col, pattern, keys).select(
            *keys, F.lit(category).alias("category"), "start", F.col("match").alias("entity")
        )
        out = spans if out is None else out.unionByName(spans)
    return out


def entity_list(text: Column, rules=ENTITY_RULES) -> Column:
    """All matches of each rule in text order, rule after rule, as (entity, category)."""
    parts = [
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0),
                    lambda m, c=category: F.struct(m.alias("entity"), F.lit(c).alias("category")))
        for category, pattern in rules
    ]
    empty = F.array().cast("array<struct<entity:string,category:string>>")
    return F.coalesce(F.concat(*parts), empty)


def _sql_pattern(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def register_tokenize(spark: SparkSession, name: str = "tokenize_pandas") -> str:
    """Register the rule extractor as a SQL function ``name(text)``.

    It is a SQL function, not a Python UDF, so a SQL caller gets the same native plan
    as the DataFrame call ``F.call_function(name, col)``.
    """
    parts = ", ".join(
        f"transform(regexp_extract_all(text, '{_sql_pattern(p)}', 0), m -> named_struct('entity', m, 'category', '{c}'))"
        for c, p in ENTITY_RULES
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        "RETURNS ARRAY<STRUCT<entity: STRING, category: STRING>> "
        f"RETURN coalesce(concat({parts}), CAST(array() AS ARRAY<STRUCT<entity: STRING, category: STRING>>))"
    )
    return name


def wrapped_names(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """Capitalised names broken across lines, with the newline turned into a comma."""
    spans = regex_spans(df, text_col, WRAPPED_NAME_RULE, keys)
    return spans.where(F.col("match").contains("\n")).select(
        *keys, "start", F.col("match").alias("raw"), F.translate("match", "\n", ",").alias("entity")
    )


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct ``(name, category)`` with the name's anchor, the token to look for in texts.

    The anchor is the first run of letters and digits, or the first symbol of a name that
    has none. ``lead`` is the length of the name before it. Empty and blank names name
    nothing and are left out.
    """
    g = gazetteer.select("name", "category").distinct()
    run = F.regexp_extract("name", TERM, 0)
    anchor = F.when(run != "", run).otherwise(F.regexp_extract("name", ANCHOR, 0))
    return g.select(
        "name", "category",
        anchor.alias("anchor"),
        (F.instr("name", anchor) - 1).alias("lead"),
        F.length("name").alias("name_len"),
    ).where(F.col("anchor") != "")


def gazetteer_mentions(df: DataFrame, text_col: str, keys: list[str], gazetteer: DataFrame) -> DataFrame:
    """Every occurrence of a gazetteer name in the text: ``keys``, start, entity, category.

    A name occurs where the text continues with exactly the name and the characters
    just before and after, if any, are not letters or digits. Overlapping and nested
    occurrences all count; a name under two categories gives two rows.

    Plan: cut each text into stretches, explode their tokens, equi-join them with the
    names' anchors (the name list is broadcast after a size check), and confirm each
    candidate by a substring comparison and the two boundary checks. A stretch also holds
    the character before it and as many after it as the longest name needs, so a name is
    found whole in the stretch where it starts. The work on a token is bounded by the
    stretch, however long the text.
    """
    names = sized_broadcast(gazetteer_names(gazetteer))
    longest = gazetteer.agg(F.coalesce(F.max(F.length("name")), F.lit(0))).first()[0]
    text = F.col(text_col)

    def stretch(at: Column) -> Column:
        first = F.greatest(at - 1, F.lit(0))
        return F.struct(at.alias("at"), first.alias("first"),
                        F.substring(text, first + 1, F.lit(STRETCH + longest + 2)).alias("text"))

    stretches = df.where(text.isNotNull() & (text != "")).select(
        *keys, F.explode(F.transform(F.sequence(F.lit(0), F.length(text) - 1, F.lit(STRETCH)), stretch)).alias("_s"))
    # Tokens and the gaps between them are computed once, in their own projection.
    split_text = stretches.select(
        *keys, "_s", F.regexp_extract_all("_s.text", F.lit(ANCHOR), 0).alias("_runs"), F.split("_s.text", ANCHOR, -1).alias("_gaps"))
    cand = split_text.select(*keys, "_s", "_runs", "_gaps", F.posexplode("_runs").alias("_i", "anchor")).join(names, "anchor")
    # Offset of token i: the gaps up to it and the tokens before it, joined and measured.
    run_start = F.length(F.array_join(F.slice("_gaps", 1, F.col("_i") + 1), "")) + F.length(
        F.array_join(F.slice("_runs", 1, F.col("_i")), "")
    )
    cand = cand.withColumn("_from", run_start - F.col("lead")).withColumn("start", (F.col("_s.first") + F.col("_from")).cast("int"))
    before = F.when(F.col("_from") > 0, F.substring("_s.text", F.col("_from"), F.lit(1))).otherwise(F.lit(""))
    after = F.substring("_s.text", F.col("_from") + F.col("name_len") + 1, F.lit(1))
    ok = (
        (F.col("_from") >= 0)
        & F.col("start").between(F.col("_s.at"), F.col("_s.at") + STRETCH - 1)
        & (F.substring("_s.text", F.col("_from") + 1, F.col("name_len")) == F.col("name"))
        & ~is_alnum_char(before)
        & ~is_alnum_char(after)
    )
    return cand.where(ok).select(*keys, "start", F.col("name").alias("entity"), "category")


def nest_mentions(units: DataFrame, mentions: DataFrame, key: str = "block_id") -> DataFrame:
    """One row per unit with its ordered mention list; empty when it has none.

    Order: start offset, then longer name first, then category.
    """
    per_unit = mentions.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("start").alias("s"), (-F.length("entity")).alias("l"), F.col("category").alias("c"),
            F.col("entity").alias("e"),
        ))).alias("_m")
    )
    ner = F.transform(F.col("_m"), lambda m: F.struct(m["e"].alias("entity"), m["c"].alias("category")))
    empty = F.array().cast("array<struct<entity:string,category:string>>")
    return units.select(key).join(per_unit, key, "left").select(key, F.coalesce(ner, empty).alias("ner"))
