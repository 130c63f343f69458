"""Decoding and encoding of JSON message values.

A value is readable when it is non-null, valid UTF-8 and one complete JSON object.
Parsing uses Spark's variant type, so every check runs in the JVM: a field counts
only when its key is present with exactly that name and its value is a JSON string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON allows these four white-space characters around a value.
_OBJECT_TEXT = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$"


def value_text(value: Column) -> Column:
    """The value bytes as text; null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def parse_object(value: Column) -> Column:
    """The value as a variant JSON object; null when unreadable.

    Unreadable: null, empty, invalid UTF-8, invalid or truncated JSON, trailing text,
    or a JSON value that is not an object.
    """
    text = value_text(value)

    def only_object(pair: Column) -> Column:
        parsed = F.try_variant_get(pair, "$[0]", "variant")
        alone = F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(alone & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)

    # As the first of exactly two elements, the text can't be followed by anything else.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(text.rlike(_OBJECT_TEXT), once(pair, only_object))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def string_field(obj: Column, key: str) -> Column:
    """Field ``key`` of a parsed object when it is a JSON string, else null."""
    return once(F.try_variant_get(obj, _path(key), "variant"), lambda field: F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")))


def read_fields(records: DataFrame, keys: Iterable[str], name: str = "_read") -> DataFrame:
    """Records with a struct column: ``readable``, and ``fields``, the keys' strings by number.

    Each message is parsed a single time. The struct goes through ``explode``, so that a later
    filter on it is not moved below and made to parse again.
    """
    read = once(parse_object(F.col("value")), lambda obj: F.struct(
        obj.isNotNull().alias("readable"), F.array(*[string_field(obj, key) for key in keys]).alias("fields")))
    return records.withColumn(name, F.explode(F.array(read)))


def encode_object(keep_nulls: bool = False, **fields: Column) -> Column:
    """A JSON object text with the given fields, escaped so that any string survives.

    Null fields are left out unless ``keep_nulls`` asks for them.
    """
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*[col.alias(name) for name, col in fields.items()]), options)
