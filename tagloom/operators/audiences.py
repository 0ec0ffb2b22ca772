"""Audiences of tags over any range of days, from small saved summaries instead of the tweets."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.hashtags import utc_day

SUMMARIES = "hashtag string, n bigint, accounts binary, day date"


def save_daily_audiences(tweets: DataFrame, folder: str, log_entries: int = 12) -> None:
    """Add a summary of each tag's accounts for every UTC day of ``tweets`` to ``folder``.

    A summary is a theta sketch of at most 2^``log_entries`` hashes (32 KB for 12), exact below that.
    Days already saved are left as they are, so call this once a day with that day's tweets.
    """
    used = tweets.select(utc_day("timestamp_ms").alias("day"), "user_id", F.explode(F.array_compact("hashtags")).alias("hashtag"))
    (used.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"), F.theta_sketch_agg("user_id", log_entries).alias("accounts"))
     .write.partitionBy("day").mode("append").parquet(folder))


def audience_overlap(spark: SparkSession, folder: str, chosen: str | None = None, first_day: datetime.date | None = None,
                     last_day: datetime.date | None = None, log_entries: int = 12) -> DataFrame:
    """Estimated accounts per tag in a range of days, and how many of them used the ``chosen`` tag as well.

    Reads only the summaries of those days.  ``chosen`` is the most used tag of the range unless given.
    Returns ``hashtag, users_est, shared_est`` for every other tag; no rows if the range has no tags.
    """
    days = spark.read.schema(SUMMARIES).parquet(folder)
    if first_day:
        days = days.where(F.col("day") >= first_day)
    if last_day:
        days = days.where(F.col("day") <= last_day)
    tags = days.groupBy("hashtag").agg(F.sum("n").alias("n"), F.theta_union_agg("accounts", log_entries).alias("accounts"))
    with_chosen = tags.where(F.col("hashtag") == chosen) if chosen else tags.orderBy(F.desc("n"), "hashtag")
    found = with_chosen.select("hashtag", "accounts").first()
    # A chosen tag that nobody used shares nothing.
    shared = F.theta_sketch_estimate(F.theta_intersection("accounts", F.lit(bytes(found.accounts)))) if found else F.lit(0)
    return (tags.where(F.col("hashtag") != (found.hashtag if found else chosen or ""))
            .select("hashtag", F.theta_sketch_estimate("accounts").cast("double").alias("users_est"), shared.cast("double").alias("shared_est")))
