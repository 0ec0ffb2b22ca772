"""Strict access to the fields of one raw JSON capture line.

A line counts as JSON only when, trimmed of ASCII white space, it is exactly one JSON object
written in strict syntax: double quotes, no repeated key in any object, nothing after the
closing brace.  Spark's ``try_parse_json`` already rejects single quotes, bare keys, NaN,
unescaped control characters and repeated keys, but it stops after the first complete
value.  Each line is therefore parsed inside a two-element array whose second element is a
fixed end marker; a line with anything after its object either fails to parse or no longer
yields exactly ``[object, marker]``.

Numeric fields accept a JSON number (the fraction truncated toward zero) or a string holding
a signed decimal integer, within range of the target type.  Booleans, nulls, other strings
and out-of-range values give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from both ends of a line before parsing.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# End marker appended after the line inside the wrapping array.
END_MARKER = "\u0000end-of-line\u0000"
_END_MARKER_JSON = '"\\u0000end-of-line\\u0000"'

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"


def wrapped_parse(line: Column) -> Column:
    """Parse ``[<trimmed line>, <end marker>]`` into a variant (null when not JSON)."""
    trimmed = F.btrim(line, F.lit(ASCII_WHITESPACE))
    return F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("," + _END_MARKER_JSON + "]")))


def object_of(wrapped: Column) -> Column:
    """The line's JSON object, or null when the line is not exactly one strict JSON object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_one_object = (
        F.try_variant_get(first, "$", "struct<>").isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(is_one_object, first)


def json_type(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def integer_field(v: Column, path: str, sql_type: str) -> Column:
    """A JSON number truncated toward zero, or a signed decimal integer string, as ``sql_type``."""
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    text = F.try_variant_get(node, "$", "string")
    return (
        F.when(kind == "STRING",
               F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast(sql_type)))
        .when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"),
              F.try_variant_get(node, "$", sql_type))
    )


def string_field(v: Column, path: str) -> Column:
    """A JSON string value, or null for any other kind of value."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def is_object(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object (even an empty one)."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def hashtag_texts(v: Column) -> Column:
    """``entities.hashtags[*].text`` in order, keeping case and repeats.

    Only object elements whose ``text`` is a JSON string count; other elements are skipped
    one by one.  A missing or non-array container gives an empty array.
    """
    items = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    texts = F.transform(
        items,
        lambda e: F.when(json_type(e, "$.text") == "STRING", F.try_variant_get(e, "$.text", "string")),
    )
    return F.coalesce(F.array_compact(texts), F.array().cast("array<string>"))
