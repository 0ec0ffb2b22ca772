"""Hashtag occurrence counts, rankings and per-tag breakdowns over cleaned tweets.

Counts are aggregates with a map-side partial step, so a hashtag carried by a third of all
tweets is summed inside every task before one row per task crosses the shuffle.  Top-K
queries order and limit in one step (``TakeOrderedAndProject``): each task keeps K rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import fold


def check_k(k) -> int:
    """Validate a top-K size: a non-negative integer (``bool`` is not accepted)."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise TypeError(f"K must be an integer, got {k!r}")
    if k < 0:
        raise ValueError(f"K must not be negative, got {k}")
    return k


def occurrences(tweets: DataFrame, *extra: str) -> DataFrame:
    """One row per hashtag occurrence: ``hashtag`` plus the requested tweet columns."""
    return tweets.select(*extra, F.explode("hashtags").alias("hashtag"))


def hashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """One row per element of every hashtag list, with its 0-based position and author."""
    return tweets.select("id", "user_id", "is_retweet", F.posexplode("hashtags").alias("pos", "hashtag")).select(
        "id", F.col("pos").cast("int").alias("pos"), "hashtag", "user_id", "is_retweet")


def hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Occurrences per case-sensitive hashtag string, repeats and retweets included."""
    return occurrences(tweets).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def ranked(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with a 1-based ``rank``; K rows per task at most."""
    k = check_k(k)
    if k == 0:
        return df.select(F.lit(1).cast("int").alias("rank"), *cols).limit(0)
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The K most used tags: n descending, then tag in UTF-8 byte order; ties keep their rows."""
    return ranked(counts, k, [F.col("n").desc(), F.col("hashtag").asc()], ["hashtag", "n"])


def top_hashtags_as_coded(counts: DataFrame, k: int = 10) -> DataFrame:
    """The K highest distinct count values, each shown with the greatest tag having it."""
    by_count = counts.groupBy("n").agg(F.max("hashtag").alias("hashtag"))
    return ranked(by_count, k, [F.col("n").desc()], ["hashtag", "n"])


def folded_counts(tweets: DataFrame) -> DataFrame:
    """Counts with spellings equal after case folding merged into one row per fold value."""
    per_spelling = occurrences(tweets).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy(fold("hashtag").alias("tag"))
            .agg(F.min("hashtag").alias("spelling"),
                 F.sum("n").alias("n"),
                 F.count(F.lit(1)).cast("int").alias("spellings")))


def spelling_groups(tweets: DataFrame) -> DataFrame:
    """Case variants of every tag written in more than one way, with each spelling's share."""
    per_spelling = (occurrences(tweets).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("tag", fold("hashtag")))
    w = Window.partitionBy("tag")
    return (per_spelling
            .withColumn("spellings", F.count(F.lit(1)).over(w))
            .withColumn("total", F.sum("n").over(w))
            .where(F.col("spellings") >= 2)
            .select("tag", F.col("hashtag").alias("spelling"), "n", (F.col("n") / F.col("total")).alias("share")))


def retweet_split(tweets: DataFrame) -> DataFrame:
    """Occurrences of every tag in original posts versus retweets."""
    return (occurrences(tweets, "is_retweet").groupBy("hashtag")
            .agg(F.count_if(~F.col("is_retweet")).alias("original"),
                 F.count_if(F.col("is_retweet")).alias("retweeted"),
                 F.count(F.lit(1)).alias("n")))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond column, whatever the session time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / 86_400_000).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.floor(c / 3_600_000) * 3_600_000)


def daily_counts(tweets: DataFrame) -> DataFrame:
    """Occurrences per (UTC day of ``timestamp_ms``, tag)."""
    return (occurrences(tweets, "timestamp_ms")
            .groupBy(utc_day("timestamp_ms").alias("day"), "hashtag")
            .agg(F.count(F.lit(1)).alias("n")))


def adoption(tweets: DataFrame) -> DataFrame:
    """Per tag and UTC day: accounts using the tag, those new to it, and all reached so far.

    Every account counts on its first day with the tag, so the total is a running sum over the
    tag's days and no set of accounts is ever held together.
    """
    uses = (occurrences(tweets, "timestamp_ms", "user_id").where("hashtag is not null")
            .select("hashtag", "user_id", utc_day("timestamp_ms").alias("day")).distinct())
    first = uses.groupBy("hashtag", "user_id").agg(F.min("day").alias("first_day"))
    so_far = Window.partitionBy("hashtag").orderBy("day")
    return (uses.join(first, ["hashtag", "user_id"]).groupBy("hashtag", "day")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("day") == F.col("first_day")).alias("new_users"))
            .withColumn("total_users", F.sum("new_users").over(so_far)))


def top_per_group(df: DataFrame, group: str, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """First ``k`` rows of every group in ``order``, with a 1-based ``rank`` per group.

    Spark applies the rank limit on each task before the shuffle (``WindowGroupLimit``),
    so only K rows per group and task travel.
    """
    k = check_k(k)
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, "rank", *cols))


def top_hashtags_per_day(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The K most used tags of every UTC day."""
    return top_per_group(daily_counts(tweets), "day", k,
                         [F.col("n").desc(), F.col("hashtag").asc()], ["hashtag", "n"])


def first_seen(tweets: DataFrame) -> DataFrame:
    """For every tag in any version: first capture time, tweet and author, and last capture time."""
    occ = occurrences(tweets, "timestamp_ms", "id", "user_id")
    first = F.min(F.struct("timestamp_ms", "id", "user_id"))
    return (occ.groupBy("hashtag")
            .agg(first.alias("f"), F.max("timestamp_ms").alias("last_ms"))
            .select("hashtag",
                    F.col("f.timestamp_ms").alias("first_ms"),
                    F.col("f.id").alias("first_id"),
                    F.col("f.user_id").alias("first_user_id"),
                    "last_ms"))


def retweet_reach(tweets: DataFrame) -> DataFrame:
    """Per tag: tweets carrying it (once each), their retweets in total and at most, authors."""
    per_tweet = tweets.select("user_id", "retweet_count", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
    return per_tweet.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.sum("retweet_count").alias("total_retweets"),
        F.max("retweet_count").alias("max_retweets"),
        F.count_distinct("user_id").alias("authors"),
    )


def author_concentration(tweets: DataFrame) -> DataFrame:
    """Per tag: occurrences, distinct authors, and the share of its heaviest author."""
    per_author = occurrences(tweets, "user_id").groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("m"))
    # Heaviest author: most occurrences, ties to the smallest user_id.
    top = F.min(F.struct((-F.col("m")).alias("neg_m"), F.col("user_id")))
    return (per_author.groupBy("hashtag")
            .agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("authors"), top.alias("t"))
            .select("hashtag", "n", "authors",
                    F.col("t.user_id").alias("top_user_id"),
                    (-F.col("t.neg_m") / F.col("n")).alias("top_share")))


def tags_per_tweet(tweets: DataFrame) -> DataFrame:
    """Histogram of the hashtag list length per tweet, with the retweets among them."""
    return (tweets.groupBy(F.size("hashtags").alias("n_tags"))
            .agg(F.count(F.lit(1)).alias("tweets"), F.count_if("is_retweet").alias("retweets")))


def bursts(tweets: DataFrame, min_count: int = 5, factor: float = 4.0) -> DataFrame:
    """Hours in which a tag is used far more than in the 24 hours before.

    Occurrences are counted per (UTC hour of ``timestamp_ms``, tag).  ``baseline`` is the
    tag's mean hourly count over the 24 preceding hours (hours without use count as zero) and
    ``ratio`` = n / (baseline + 1).  The first 24 hours of the capture have no full baseline and are
    left out; it starts with the hour by which one in a thousand occurrences has passed, so single
    tweets with a wrong old date don't count as its start.  A row is reported when n >= ``min_count`` and
    ratio >= ``factor``.  The window runs per tag over at most one row per hour, after the
    counts are combined, so a tag present in a third of all tweets costs one row per hour.
    """
    hourly = (occurrences(tweets, "timestamp_ms")
              .groupBy(utc_hour("timestamp_ms").alias("hour"), "hashtag")
              .agg(F.count(F.lit(1)).alias("n")))
    start = occurrences(tweets, "timestamp_ms").agg(
        F.expr("percentile_disc(0.001) WITHIN GROUP (ORDER BY timestamp_ms div 3600000)")).first()[0]
    seconds = F.unix_seconds("hour")
    before = Window.partitionBy("hashtag").orderBy(seconds).rangeBetween(-24 * 3600, -1)
    baseline = F.coalesce(F.sum("n").over(before), F.lit(0)) / 24.0
    return (hourly.withColumn("baseline", baseline)
            .withColumn("ratio", F.col("n") / (F.col("baseline") + 1))
            .where((F.col("n") >= min_count) & (F.col("ratio") >= factor) & (seconds >= (int(start or 0) + 24) * 3600))
            .select("hour", "hashtag", "n", "baseline", "ratio"))
