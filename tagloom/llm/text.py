"""Word, line and table helpers shared by the text operators (built-in Spark functions only).

A word is a run of characters other than the space and the five ASCII controls tab to
carriage return; a null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.sources.tables import read_table, work_folder, write_table

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that its plan runs once."""
    path = work_folder(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def broadcast_if_small(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A saved table of narrow rows, sent to every task when it has at most ``max_rows``.

    A join with it then leaves the other side, such as all texts, where it is.  Beyond that number both
    sides are shuffled.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long."""
    return F.size(words(text)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` the pattern class ``characters`` holds, as a long."""
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")
