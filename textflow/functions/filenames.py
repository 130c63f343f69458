"""Upload file names: suffix, acceptance, kind and safe storage names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Suffixes the upload service accepts, and the kind of renderer each one goes to.
ACCEPTED_SUFFIXES = ["pdf", "jpeg", "png"]
SUFFIX_KINDS = {"pdf": "pdf", "jpeg": "image", "png": "image"}

NO_FILE = "No file present"
BAD_TYPE = "Incorrect file type"

# White space as the upload service splits it, after folding to ASCII.
_WS = r"[ \t\n\r\f\x0B\x1C-\x1F]"


def suffix(filename: Column) -> Column:
    """Part after the last '.', lower-cased, nothing trimmed; null without a '.'."""
    return F.when(filename.contains("."), F.lower(F.substring_index(filename, ".", -1)))


def upload_error(filename: Column) -> Column:
    """The upload service's rejection message, or null when the file is accepted."""
    return (
        F.when(filename.isNull() | (filename == ""), F.lit(NO_FILE))
        .when(F.coalesce(~suffix(filename).isin(ACCEPTED_SUFFIXES), F.lit(True)), F.lit(BAD_TYPE))
    )


def file_kind(filename: Column, unsupported: str | None = "unsupported") -> Column:
    """'pdf' or 'image' from the suffix; ``unsupported`` otherwise."""
    sfx = suffix(filename)
    expr = F.when(sfx == "pdf", F.lit("pdf")).when(sfx.isin("png", "jpeg"), F.lit("image"))
    return expr.otherwise(F.lit(unsupported)) if unsupported is not None else expr


@pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """NFKD decomposition, then every non-ASCII character dropped."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    )


def safe_name(filename: Column) -> Column:
    """A safe ASCII storage name, the way the upload service cleans names.

    Only the Unicode fold runs in Python (Spark has no NFKD); the rest are native
    regular-expression replacements.
    """
    out = F.translate(ascii_fold(filename), "/", " ")
    out = F.regexp_replace(out, f"^{_WS}+|{_WS}+$", "")
    out = F.regexp_replace(out, f"{_WS}+", "_")
    out = F.regexp_replace(out, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(out, r"^[._]+|[._]+$", "")


def content_id(filename: Column, content: Column) -> Column:
    """32 hex digits from (filename, content); null and empty are told apart.

    The name and bytes are length-prefixed, so no two different pairs share an input.
    """
    name_bytes = filename.cast("binary")
    part_name = F.when(filename.isNull(), F.lit("N").cast("binary")).otherwise(
        F.concat(F.lit("S").cast("binary"), F.lpad(F.octet_length(name_bytes).cast("string"), 12, "0").cast("binary"), name_bytes)
    )
    part_content = F.when(content.isNull(), F.lit("N").cast("binary")).otherwise(
        F.concat(F.lit("B").cast("binary"), content)
    )
    return F.md5(F.concat(part_name, part_content))
