"""What became of tweets after they were first counted: late versions, and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.hashtags import utc_day
from tagloom.operators.ingest import tweets_and_notices, valid_tweet_rows
from tagloom.operators.versions import latest_versions
from tagloom.schemas import TWEET_COLUMNS
from tagloom.session import checkpointed

_ORDER = [c for c in TWEET_COLUMNS if c != "id"]


def restated_daily_counts(lines: DataFrame, report_hour: int = 1) -> DataFrame:
    """Per UTC day and tag: occurrences as first reported, and as known in the end.

    A day's first report is made at ``report_hour`` on the next day, from the lines that had arrived by
    then.  Returns ``day, hashtag, first_n, final_n``.  All reports are made in one pass: only the days
    that a tweet's own versions fall on can count it, so each tweet meets few reports.
    """
    valid = valid_tweet_rows(lines, keep=["arrived_at"])
    versions = checkpointed(valid.groupBy(*TWEET_COLUMNS).agg(F.min("arrived_at").alias("arrived_at")))
    day = utc_day("timestamp_ms")
    reported_ms = (F.unix_date("day").cast("bigint") + 1) * 86_400_000 + report_hour * 3_600_000
    known = (versions.select("id", day.alias("day")).distinct().join(versions, "id")
             .where(F.unix_micros("arrived_at") < reported_ms * 1000)
             .groupBy("id", "day").agg(F.max(F.struct(*_ORDER)).alias("v")).select("day", "v.timestamp_ms", "v.hashtags").where(day == F.col("day")))
    final = latest_versions(versions).select(day.alias("day"), "hashtags")
    counted = lambda tweets, *n: tweets.select("day", F.explode("hashtags").alias("hashtag"), *[F.lit(x).alias(c) for x, c in zip(n, ("first_n", "final_n"))])
    return counted(known, 1, 0).unionByName(counted(final, 0, 1)).groupBy("day", "hashtag").agg(F.sum("first_n").alias("first_n"), F.sum("final_n").alias("final_n"))


def hashtag_deletions(lines: DataFrame) -> DataFrame:
    """Per tag: its tweets, how many were deleted, and how often those had been retweeted by then.

    A deleted tweet's retweets are those of its latest version captured up to the deletion, 0 if there is
    none or the notice has no usable time.  Returns ``hashtag, tweets, deleted, retweets``.
    """
    parsed = checkpointed(tweets_and_notices(lines))
    notices = checkpointed(parsed.where("deleted_id is not null").groupBy(F.col("deleted_id").alias("id")).agg(F.min("deleted_ms").alias("deleted_ms")))
    versions = parsed.where("valid").select(*TWEET_COLUMNS)
    by_then = latest_versions(versions.join(notices, "id").where(F.col("timestamp_ms") <= F.col("deleted_ms"))).select("id", "retweet_count")
    tweets = (latest_versions(versions).select("id", F.array_distinct("hashtags").alias("hashtags"))
              .join(notices.select("id", F.lit(1).alias("deleted")), "id", "left").join(by_then, "id", "left"))
    return (tweets.select(F.explode("hashtags").alias("hashtag"), "deleted", "retweet_count").groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("tweets"), F.count("deleted").alias("deleted"),
                 F.coalesce(F.sum("retweet_count"), F.lit(0)).alias("retweets")))
