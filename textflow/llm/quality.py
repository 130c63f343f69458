"""Judging text quality by rules that vote, weighted by how right each one proves.

Filters that demand that every rule passes throw away a text for one odd figure. Here a
rule votes good or bad or abstains, and expectation-maximisation finds from the votes
alone how often each rule is right about good and about bad texts: it alternates between
the probability that each text is good, given the rules' accuracies, and the accuracies,
given those probabilities. A text is kept if it is more likely good than bad.

All of it runs as DataFrame expressions. Texts with the same votes are alike to the
method, so it works on counts of vote patterns, at most ``3 ** rules`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textflow.llm.common import WORD, text_of
from textflow.session import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
WINDOW = 5
#: A word of letters only, with or without punctuation after it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}'-]++[.,;:!?]*+(?![^\x20\x09-\x0D])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur more than once in the array.

    Runs are hashed and sorted together with their positions, so equal ones stand side by
    side; the cost is that of a sort, also where a text repeats itself throughout.
    """
    n = F.size(words) - WINDOW + 1
    hashes = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(runs: Column) -> Column:
        # The low bits hold the position, the others the hash.
        low = F.pow(F.lit(2.0), F.length(F.bin(F.size(runs).cast("long")))).cast("long") - 1
        keys = _let(low, lambda m: F.sort_array(
            F.transform(runs, lambda h, i: h.bitwiseAND(F.bitwise_not(m)).bitwiseOR(i.cast("long")))))

        def positions(sorted_keys: Column, m: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                one, other = F.get(sorted_keys, i), F.get(sorted_keys, j)
                return F.coalesce(one.bitwiseXOR(other) <= m, F.lit(False)) & (one.bitwiseXOR(other) >= 0)

            found = F.filter(sorted_keys, lambda _, i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(found, lambda k: k.bitwiseAND(m)))

        at = _let(keys, lambda k: _let(low, lambda m: positions(k, m)))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            at, start,
            lambda seen, p: F.struct(
                (p + WINDOW).alias("end"), (seen["n"] + p + WINDOW - F.greatest(seen["end"], p)).alias("n")),
            lambda seen: seen["n"])

    some = _let(hashes, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs))
                .otherwise(F.lit(0).cast("long")))
    return F.when(n >= 2, some).otherwise(F.lit(0).cast("long"))


def measure(documents: DataFrame) -> DataFrame:
    """Add what the rules look at; columns of the same names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a
    word), ``n_dup_lines`` (equal to an earlier line), ``n_plain_words`` (of letters only)
    and ``n_repeat_words`` (words in runs of five that the text holds more than once). A
    null text has none of anything.
    """
    text = text_of()
    length = F.char_length(text)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    figures = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    return (
        documents.withColumn("_words", figures).withColumn("_lines", by_line)
        .withColumns({
            "n_words": F.col("_words.n_words"),
            "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (length - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.col("_lines.n_lines"),
            "n_dup_lines": F.col("_lines.dup"),
            "n_plain_words": F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
        })
        .drop("_words", "_lines")
    )


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote on a measured text: 1 good, -1 bad, 0 no opinion."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    length, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    repeats = F.col("n_repeat_words") / n
    lines = F.col("n_dup_lines") / F.when(F.col("n_lines") > 1, F.col("n_lines"))
    plain = F.col("n_plain_words") / n
    return {
        "size": _vote(F.col("n_words"), F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": _vote(length, length.between(3, 9), (length < 2.5) | (length > 12)),
        "symbols": _vote(symbols, symbols <= 0.02, symbols > 0.1),
        "plain_words": _vote(plain, plain >= 0.85, plain < 0.7),
        "repeated_words": _vote(repeats, repeats <= 0.05, repeats > 0.15),
        "repeated_lines": _vote(lines, lines <= 0.1, lines > 0.3),
    }


def fit_accuracies(patterns: DataFrame, rules: list[str], steps: int = 15) -> tuple[float, dict[str, dict]]:
    """How often each rule votes good, bad or not at all on good and on bad texts.

    ``patterns`` has one row for each combination of votes and its number of texts ``n``.
    A step is one aggregation over them. The start, and a weight of a hundredth of all
    texts that keeps to it, say that a good text fails one rule in twenty and a bad one every
    third; so the two classes cannot change places. Returns the share of good texts and, for each rule, the
    probability of each vote as (for good, for bad).
    """
    start = {1: (0.95, 0.67), -1: (0.05, 0.33), 0: (1.0, 1.0)}
    share, chances = 0.8, {rule: start for rule in rules}
    for _ in range(steps):
        good = posterior(share, chances)
        sums = [F.sum("n").alias("all"), F.sum(F.col("n") * good).alias("good")]
        for rule in rules:
            for vote in (1, -1):
                held = F.when(F.col(rule) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(held).alias(f"{rule} {vote}"), F.sum(held * good).alias(f"{rule} {vote} good")]
        row = patterns.agg(*sums).first()
        if not row["all"]:
            return share, chances
        prior = 0.01 * row["all"] + 1
        share = (row["good"] + 0.8 * prior) / (row["all"] + prior)
        new = {}
        for rule in rules:
            cast = {}
            for k in (0, 1):  # of votes cast, for good and for bad texts
                n = [row[f"{rule} {v} good"] if k == 0 else row[f"{rule} {v}"] - row[f"{rule} {v} good"] for v in (1, -1)]
                cast[k] = [(x + start[v][k] * prior) / (sum(n) + prior) for x, v in zip(n, (1, -1))]
            new[rule] = {1: (cast[0][0], cast[1][0]), -1: (cast[0][1], cast[1][1]), 0: (1.0, 1.0)}
        done = all(abs(new[r][1][k] - chances[r][1][k]) < 1e-4 for r in rules for k in (0, 1))
        chances = new
        if done:
            break
    return share, chances


def posterior(share: float, chances: dict[str, dict]) -> Column:
    """Probability that a text with the given votes is good."""
    good, bad = F.lit(share), F.lit(1 - share)
    for rule, by_vote in chances.items():
        vote = F.col(rule)
        good *= F.when(vote == 1, by_vote[1][0]).when(vote == -1, by_vote[-1][0]).otherwise(by_vote[0][0])
        bad *= F.when(vote == 1, by_vote[1][1]).when(vote == -1, by_vote[-1][1]).otherwise(by_vote[0][1])
    return good / (good + bad)


def judge(documents: DataFrame) -> DataFrame:
    """Measure each text and add ``quality``, the probability that it is good.

    Returns ``doc_id``, the figures of ``measure`` and ``quality``, one row for each input
    row. Empty and null texts have a single vote, that of their size, against them.
    """
    rules = votes()
    figures = ["n_words", "word_chars", "n_symbols", "n_plain_words", "n_lines", "n_dup_lines", "n_repeat_words"]
    measured = stored(measure(documents).select("doc_id", *figures), "text-figures")
    voted = measured.withColumns({f"vote_{name}": vote for name, vote in rules.items()})
    names = [f"vote_{name}" for name in rules]
    patterns = stored(voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    share, chances = fit_accuracies(patterns, names)
    return voted.withColumn("quality", posterior(share, chances)).drop(*names)
