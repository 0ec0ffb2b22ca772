"""String expressions: case folding, display labels and JSON list rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Case-folding key used for case-insensitive equality and order.

    Lower-cases after mapping the Turkish capital dotted I and dotless i to a plain ``i``
    (plain lower-casing would turn the dotted I into two characters), then maps the Greek
    final sigma to the ordinary sigma (lower-casing chooses between them by position).
    """
    return F.translate(F.lower(F.translate(_col(c), "İı", "ii")), "ς", "σ")


def user_label(name: Column | str, user_id: Column | str) -> Column:
    """Display label of a user: ``(name, id)``, the name unescaped and the id in decimal."""
    return F.concat(F.lit("("), _col(name), F.lit(", "), _col(user_id).cast("string"), F.lit(")"))


def triplet_label(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """Display label of a hashtag triplet: ``(a, b, c)``."""
    return F.concat(F.lit("("), _col(a), F.lit(", "), _col(b), F.lit(", "), _col(c), F.lit(")"))


def encode_list(c: Column | str) -> Column:
    """A string array as compact JSON text, e.g. ``["a","b"]``.

    Quotes and backslashes are escaped with a backslash and control characters are
    escaped; every other character, non-ASCII included, is written literally.
    """
    return F.to_json(_col(c))


def decode_list(c: Column | str) -> Column:
    """Inverse of :func:`encode_list`: JSON text to ``array<string>``."""
    return F.from_json(_col(c), "array<string>")


def user_labels_json(users: Column | str) -> Column:
    """An ``array<struct<user_id, user_name>>`` rendered as a JSON list of user labels."""
    return encode_list(F.transform(_col(users), lambda u: user_label(u["user_name"], u["user_id"])))
