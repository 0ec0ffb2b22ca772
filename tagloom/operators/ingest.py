"""Raw capture lines to typed tweet rows: parse, validate, quarantine.

Every line is parsed exactly once.  The parse sits inside a generator so that filters on
the extracted fields cannot be pushed below it, which would repeat the JSON parse in the
filter condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import tweet_json as J
from tagloom.operators.versions import latest_versions
from tagloom.schemas import TWEET_COLUMNS

# First failing check of a rejected line, in the order the checks are made.
REJECTION_REASONS = [
    "not_json", "id", "timestamp_ms", "text", "user", "user.name", "user.id",
    "user.followers_count", "retweet_count",
]

_KEY_COLUMNS = ["source_file", "line_offset"]


def _with_object(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``obj``, the parsed JSON object of ``line`` (null when the line is not one)."""
    lines = lines.select(*dict.fromkeys([*keep, "line"]))
    parsed = F.inline(F.array(F.struct(J.object_of(J.wrapped_parse(F.col("line"))).alias("obj"))))
    return lines.select(*keep, parsed)


def _typed_fields(obj: str = "obj") -> list:
    v = F.col(obj)
    user = F.try_variant_get(v, "$.user", "variant")
    return [
        J.integer_field(v, "$.id", "bigint").alias("id"),
        J.integer_field(v, "$.timestamp_ms", "bigint").alias("timestamp_ms"),
        J.string_field(v, "$.text").alias("text"),
        J.integer_field(user, "$.id", "bigint").alias("user_id"),
        J.string_field(user, "$.name").alias("user_name"),
        J.integer_field(user, "$.followers_count", "int").alias("followers_count"),
        F.when(v.isNotNull(), F.coalesce(J.is_object(v, "$.retweeted_status"), F.lit(False)))
        .alias("is_retweet"),
        J.integer_field(v, "$.retweet_count", "int").alias("retweet_count"),
        F.when(v.isNotNull(), J.hashtag_texts(v)).alias("hashtags"),
        F.coalesce(J.is_object(v, "$.user"), F.lit(False)).alias("_user_is_object"),
        v.isNotNull().alias("_is_json"),
    ]


def _classified(lines: DataFrame, keep: list[str], *more: Column) -> DataFrame:
    """Typed fields, ``more`` columns of ``obj``, and ``reason``, the first failing check (null for a valid line)."""
    typed = _with_object(lines, keep).select(*keep, *_typed_fields(), *more)
    checks = [
        ("not_json", ~F.col("_is_json")),
        ("id", F.col("id").isNull()),
        ("timestamp_ms", F.col("timestamp_ms").isNull() | (F.col("timestamp_ms") < 0)),
        ("text", F.col("text").isNull()),
        ("user", ~F.col("_user_is_object")),
        ("user.name", F.col("user_name").isNull()),
        ("user.id", F.col("user_id").isNull()),
        ("user.followers_count", F.col("followers_count").isNull()),
        ("retweet_count", F.col("retweet_count").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return typed.withColumn("reason", reason)


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """One row per raw line with the nine typed tweet fields, null where unusable; no filtering."""
    typed = _with_object(lines, _KEY_COLUMNS).select(*_KEY_COLUMNS, *_typed_fields())
    return typed.select(*_KEY_COLUMNS, *TWEET_COLUMNS)


def classify_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of every line plus ``reason`` (null when the line is valid).

    ``keep`` lists the input columns carried along (default: all of them).
    """
    keep = list(lines.columns) if keep is None else keep
    return _classified(lines, keep).drop("_is_json", "_user_is_object")


def valid_tweet_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed lines whose required fields are all usable, before any de-duplication."""
    keep = _KEY_COLUMNS if keep is None else keep
    return classify_lines(lines, keep).where(F.col("reason").isNull()).select(*keep, *TWEET_COLUMNS)


def retweeted_accounts(lines: DataFrame) -> DataFrame:
    """Per retweeted account: distinct retweets, distinct accounts making them, and their time range.

    Counts the valid lines whose ``retweeted_status`` names a user with a usable id.  Later
    versions and repeated deliveries of a retweet add nothing.
    """
    account = J.integer_field(F.col("obj"), "$.retweeted_status.user.id", "bigint").alias("retweeted_user_id")
    return (_classified(lines, [], account)
            .where(F.col("reason").isNull() & F.col("retweeted_user_id").isNotNull())
            .groupBy("retweeted_user_id")
            .agg(F.count_distinct("id").alias("retweets"), F.count_distinct("user_id").alias("retweeters"),
                 F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms")))


def tweets_and_notices(lines: DataFrame) -> DataFrame:
    """Typed fields of every valid tweet line (``valid``) and the tweet id of every delete notice (``deleted_id``).

    A notice is a JSON object with a usable id at ``delete.status.id``; ``deleted_ms`` is its usable
    ``delete.timestamp_ms``.  Other lines are left out.
    """
    deleted = J.integer_field(F.col("obj"), "$.delete.status.id", "bigint").alias("deleted_id")
    time = J.integer_field(F.col("obj"), "$.delete.timestamp_ms", "bigint")
    return (_classified(lines, [], deleted, F.when(time >= 0, time).alias("deleted_ms"))
            .select(*TWEET_COLUMNS, F.col("reason").isNull().alias("valid"), "deleted_id", "deleted_ms")
            .where(F.col("valid") | F.col("deleted_id").isNotNull()))


def rejected_tweet_lines(lines: DataFrame) -> DataFrame:
    """Every line the cleaner drops, unchanged, with the first reason it fails."""
    keep = [*_KEY_COLUMNS, "line"]
    return (classify_lines(lines, keep)
            .where(F.col("reason").isNotNull())
            .select(*keep, "reason"))


def rejection_summary(lines: DataFrame) -> DataFrame:
    """Number of lines per outcome: ``valid`` or the first reason for rejection."""
    return (classify_lines(lines, [])
            .select(F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("lines")))


def clean_tweets(lines: DataFrame) -> DataFrame:
    """The cleaned tweet table: valid lines reduced to the latest version of every id."""
    return latest_versions(valid_tweet_rows(lines, keep=[]))
