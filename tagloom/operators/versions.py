"""Tweet versions: keep the latest version of every tweet id.

The latest version is the row with the greatest ``timestamp_ms``; ties go to the greatest
text, then user_id, user_name, followers_count, is_retweet (true above false),
retweet_count and hashtags.  That order is exactly Spark's ordering of a struct of those
columns in that order (strings by UTF-8 bytes, arrays element by element with a prefix
first), so the choice is one ``max`` aggregate per id.  Unlike a ranking window, the
aggregate is combined map-side before the shuffle, so an id with very many copies never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.schemas import TWEET_COLUMNS, TWEETS

_ORDER_COLUMNS = [c for c in TWEET_COLUMNS if c != "id"]

# Tweet rows that say what the merge which wrote them changed.
MARKED = T.StructType([*TWEETS.fields, T.StructField("change", T.StringType()), T.StructField("old", T.StructType(
    [f for f in TWEETS.fields if f.name in ("timestamp_ms", "user_id", "user_name", "hashtags")]))])


def latest_versions(tweets: DataFrame) -> DataFrame:
    """One row per id: the whole latest version.  Idempotent and independent of row order."""
    best = F.max(F.struct(*_ORDER_COLUMNS)).alias("v")
    return tweets.groupBy("id").agg(best).select("id", *[F.col("v")[c].alias(c) for c in _ORDER_COLUMNS])


def first_captures(tweets: DataFrame) -> DataFrame:
    """Latest versions with ``first_ms``, the smallest ``timestamp_ms`` among all rows of the id."""
    best = F.max(F.struct(*_ORDER_COLUMNS)).alias("v")
    return tweets.groupBy("id").agg(best, F.min("timestamp_ms").alias("first_ms")).select("id", "first_ms", "v.*")


def merge_versions(base: DataFrame, batch: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of tweet versions into a tweet table, keeping the latest version per id.

    Ids only in the base keep their row, ids only in the batch are inserted; merging the
    same batch twice gives the same table.  Tweets whose ``id`` is in ``deleted`` are left out,
    whichever side they come from.
    """
    cols = TWEET_COLUMNS
    rows = base.select(*cols).unionByName(batch.select(*cols))
    return latest_versions(rows if deleted is None else rows.join(deleted.select("id"), "id", "left_anti"))


def merge_marking_changes(base: DataFrame, batch: DataFrame) -> DataFrame:
    """``merge_versions`` with what changed: rows of the schema ``MARKED``.

    ``change`` is ``inserted``, ``replaced``, or null for a row left as it was; ``old`` holds the replaced
    version.  ``base`` may hold several versions of an id, of which the latest one counts.
    """
    rows = (base.select(*TWEET_COLUMNS, F.lit(True).alias("saved"))
            .unionByName(batch.select(*TWEET_COLUMNS, F.lit(False).alias("saved"))))
    version = F.struct(*_ORDER_COLUMNS)
    merged = rows.groupBy("id").agg(F.max(version).alias("v"), F.max(F.when(F.col("saved"), version)).alias("old"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("old") != F.col("v"), "replaced")
    old = F.struct(*[F.col("old")[f.name].alias(f.name) for f in MARKED["old"].dataType])
    return merged.select("id", *[F.col("v")[c].alias(c) for c in _ORDER_COLUMNS], change.alias("change"),
                         F.when(change == "replaced", old).alias("old"))


def version_stats(tweets: DataFrame) -> DataFrame:
    """Per tweet id: how many versions were captured and over what time range.

    Exact duplicate rows are first combined into one row with a count, map-side, so a tweet
    re-delivered very many times costs one row per distinct version after the first stage.
    """
    distinct_rows = tweets.groupBy(*TWEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        (F.max("retweet_count") - F.min("retweet_count")).alias("retweet_gain"),
        F.count_distinct("user_name").alias("names"),
    )
