"""Deleting runs of lines that appeared earlier in the collection.

A run is a number of neighbouring lines, fewer lines with many words, or a whole text that has
fewer lines.  Lines are hashed, and every run elects the line with the smallest hash: a fingerprint,
guaranteed to be the same wherever the run stands.  Only elected lines become rows, about one in two.
Those whose hash occurs once need no further look.  Around each of the others the match is extended to
both sides, as far as the runs that elected it reach; neighbouring fingerprints carry it on, so a repeated
passage of any length goes to both of its ends.  The first place of every run stays, later ones are deleted.

A line repeated in very many documents is one row per place, never a list, and the first places
are a table of their own, so a join on a frequent line can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import SPACE_RUN, SPACES, broadcast_if_small, saved


def _electing(start: Column, length: int, at: Column, run: int, long: int) -> Column:
    """The run of ``length`` lines from ``start`` if it elects line ``at``, else null.

    The leftmost of equal hashes is elected, so equal runs elect the same line.
    """
    lines = [F.get("lines", start + k) for k in range(length)]
    hashes = [line["hash"] for line in lines]
    valid = (start >= 0) & (start + length <= F.size("lines"))
    if length < run:
        valid &= (F.size("lines") == length) | (reduce(lambda a, b: a + b, [line["words"] for line in lines]) >= long)
    elected = reduce(lambda later, k: F.when(hashes[k] == F.least(*hashes, F.lit(2 ** 63 - 1)), start + k).otherwise(later),
                     reversed(range(length)), F.lit(None).cast("int"))
    return F.when(valid & (elected == at), F.struct(
        start.alias("start"), F.lit(length).alias("length"), F.xxhash64(*hashes).alias("key")))


def fingerprints(docs: DataFrame, run: int, long: int, id_col: str, text_col: str) -> DataFrame:
    """The elected lines, as ``doc_id, fingerprint, runs``: the runs that elected each one.

    Lines are numbered from zero without counting those that have no word.
    """
    lines = F.filter(F.transform(F.split(F.col(text_col).cast("string"), "\n"), lambda line: F.btrim(line, F.lit(SPACES))),
                     lambda line: F.length(line) > 0)
    hashed = docs.select(F.col(id_col).alias("doc_id"), F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("hash"), F.size(F.split(line, SPACE_RUN)).alias("words"))).alias("lines"))
    at = F.col("at")
    runs = F.array_compact(F.array(*[_electing(at - before, length, at, run, long)
                                     for length in range(1, run + 1) for before in range(length)]))
    return (hashed.select("doc_id", "lines", F.posexplode("lines").alias("at", "line"))
            .select("doc_id", F.col("line.hash").alias("fingerprint"), at, runs.alias("runs")).where(F.size("runs") > 0))


def remove_repeated_lines(docs: DataFrame, run: int = 3, long: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the runs of lines that also start earlier.

    A run has ``run`` or more lines, or ``long`` or more words in fewer lines.  A text of fewer
    lines and words is a run as a whole, and goes if an earlier text is the same.
    Earlier means in a document with a smaller id, or higher up in the same one.  Lines are
    compared without white space at their ends; lines without a word are passed over and stay.
    Returns ``doc_id, text, n_lines, n_removed``, a row per input row.  Null texts stay null with
    zero lines; rows sharing an id are treated as one document, rows without an id come before all others
    and stay whole.
    """
    elected = saved(fingerprints(docs, run, long, id_col, text_col), "line-fingerprints")
    place = F.struct("doc_id", "at")
    repeated = (elected.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first < last").select("fingerprint"))
    runs = saved(elected.join(repeated, "fingerprint", "left_semi").select("doc_id", F.inline("runs")), "repeated-runs")
    start = F.struct("doc_id", "start")
    first = (runs.groupBy("key").agg(F.min(start).alias("first"), F.max(start).alias("last"))
             .where("first < last").select("key", "first"))
    removed = saved(runs.join(first, "key").where(start > F.col("first"))
                    .select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
                    .where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("at").alias("removed")), "removed-lines")

    # Only texts that lose a line have to meet their list.
    changed = broadcast_if_small(removed.select("doc_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    lines = F.split("text", "\n")
    has_word = lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0
    whole = texts.join(changed, "doc_id", "left_anti").select(
        "doc_id", "text", F.coalesce(F.size(F.filter(lines, has_word)), F.lit(0)).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_removed"))
    cut = (texts.join(changed, "doc_id", "left_semi").join(removed, "doc_id")
           .select("doc_id", "removed", lines.alias("lines"))
           .select("*", F.filter(F.transform("lines", lambda line, at: F.when(has_word(line), at)), lambda at: at.isNotNull()).alias("worded"))
           .select("doc_id", "lines", "worded", F.transform("removed", lambda k: F.get("worded", k)).alias("removed"))
           .select("*", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed").alias("kept"))
           .select("doc_id", F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
                   F.size("worded").cast("long").alias("n_lines"), F.size("removed").cast("long").alias("n_removed")))
    return whole.unionByName(cut)
