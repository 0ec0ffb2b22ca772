"""Health of the raw capture: per-file inventory, late and re-delivered lines, hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.hashtags import utc_hour
from tagloom.operators.ingest import classify_lines
from tagloom.session import checkpointed


def arrival_ms(c: str = "arrived_at") -> F.Column:
    """A timestamp as epoch milliseconds, rounded down."""
    return F.floor(F.unix_micros(F.col(c)) / 1000).cast("bigint")


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per capture file: lines, bytes, valid lines, arrival time and tweet time range."""
    rows = classify_lines(lines, ["source_file", "line", "arrived_at"])
    valid = F.col("reason").isNull()
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.count_if(valid).alias("valid"),
        F.max("arrived_at").alias("arrived_at"),
        F.min(F.when(valid, F.col("timestamp_ms"))).alias("min_ts_ms"),
        F.max(F.when(valid, F.col("timestamp_ms"))).alias("max_ts_ms"),
    )


def late_lines(valid_rows: DataFrame, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Valid lines that landed more than ``max_lag_ms`` after their capture timestamp."""
    lag = arrival_ms() - F.col("timestamp_ms")
    return (valid_rows.withColumn("lag_ms", lag)
            .where(F.col("lag_ms") > max_lag_ms)
            .select("source_file", "line_offset", "id", "timestamp_ms", "arrived_at", "lag_ms"))


def line_digest(c: str = "line") -> F.Column:
    """SHA-256 of a line as 32 bytes: a short stand-in for the line in shuffles."""
    return F.unhex(F.sha2(F.col(c), 256))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line values delivered more than once, byte for byte, and where the copies landed.

    Most lines are unique, so the lines themselves are not shuffled to find the repeats:
    first only 32-byte digests are counted, then just the lines whose digest repeats are
    grouped by their full text (which keeps the result exact whatever the digests do).
    When the repeated digests are few, adaptive execution broadcasts them and the lines
    are filtered where they lie.
    """
    keyed = lines.select("line", "source_file", "arrived_at", line_digest().alias("digest"))
    repeated = (keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("c"))
                .where(F.col("c") >= 2).select("digest"))
    candidates = keyed.join(checkpointed(repeated), "digest", "left_semi")
    return (candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"))
            .where(F.col("copies") >= 2))


def hourly_volume(valid_rows: DataFrame) -> DataFrame:
    """Per UTC hour of tweet time: valid lines, distinct tweets, retweet lines, re-deliveries.

    Distinct lines are counted by their SHA-256 digest rather than their full text, which
    keeps raw text out of the shuffle.
    """
    hour = utc_hour("timestamp_ms").alias("hour")
    return (valid_rows.groupBy(hour)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("id").alias("tweets"),
                 F.count_if("is_retweet").alias("retweet_lines"),
                 F.count_distinct(line_digest()).alias("distinct_lines"))
            .select("hour", "lines", "tweets", "retweet_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("copies")))


def capture_gaps(lines: DataFrame, min_hours: int = 1) -> DataFrame:
    """Stretches of whole UTC hours in which no capture file landed, between the first and last.

    Arrival hours are reduced to one row each before they are ordered, so the ordering window
    holds one row per hour of capture (8,760 a year) however many lines there are.  Returns
    gap_start (first empty hour), gap_end (the next hour with arrivals) and hours, for gaps of
    at least ``min_hours`` empty hours.
    """
    hour_ms = 3_600_000
    hours = (lines.select((F.floor(F.unix_micros("arrived_at") / (1000 * hour_ms))).cast("bigint").alias("h"))
             .distinct())
    ordered = Window.orderBy("h")
    return (hours.withColumn("prev", F.lag("h").over(ordered))
            .where(F.col("h") - F.col("prev") - 1 >= min_hours)
            .select(F.timestamp_millis((F.col("prev") + 1) * hour_ms).alias("gap_start"),
                    F.timestamp_millis(F.col("h") * hour_ms).alias("gap_end"),
                    (F.col("h") - F.col("prev") - 1).alias("hours")))
