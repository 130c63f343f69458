"""Text expressions: word terms, entity normalisation, social-text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and digits.
TERM = r"[\p{L}\p{N}]+"
# Characters that are letters or digits, for word-boundary checks.
ALNUM_CHAR = r"^[\p{L}\p{N}]$"

# Entity rules: a capitalised name of one to five words joined by single spaces,
# and a run of ASCII digits.
NAME_RULE = r"\p{Lu}\p{Ll}{2,}(?: \p{Lu}\p{Ll}{2,}){0,4}"
CARDINAL_RULE = r"[0-9]+"
ENTITY_RULES = [("NAME", NAME_RULE), ("CARDINAL", CARDINAL_RULE)]

# A capitalised name whose words are joined by a space or a newline, at least two words.
WRAPPED_NAME_RULE = r"\p{Lu}\p{Ll}{2,}(?:[ \n]\p{Lu}\p{Ll}{2,}){1,4}"

# Words that flip the polarity of the next word.
NEGATIONS = ["not", "no", "never"]


def terms(text: Column) -> Column:
    """Lower-cased word terms of ``text``, in order, repeats kept; null for null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), 0), lambda t: F.lower(t))


def normalize_entity(entity: Column) -> Column:
    """Replace each newline in an entity with a comma; nothing else changes."""
    return F.translate(entity, "\n", ",")


def clean_social_text(text: Column) -> Column:
    """Delete links, handles, hash marks, ``RT`` markers and colons, in that order.

    ``RT`` also goes from inside words (``START`` becomes ``STA``); spacing is kept.
    """
    out = F.regexp_replace(text, r"http\S+", "")
    out = F.regexp_replace(out, r"@[A-Za-z0-9_]+", "")
    out = F.regexp_replace(out, "#", "")
    out = F.regexp_replace(out, "RT", "")
    return F.regexp_replace(out, ":", "")


def is_alnum_char(ch: Column) -> Column:
    """Whether a one-character string is a letter or digit; false for the empty string."""
    return ch.rlike(ALNUM_CHAR)


def code_points(text: Column) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.length(text)
