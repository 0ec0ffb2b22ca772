"""The capture stream gives the batch results whatever the batch boundaries and restarts."""

import datetime

from tagloom import schemas
from tagloom.operators import hashtags, ingest
from tagloom.sources.tables import read_named
from tagloom.streaming import capture


def land(spark, lines, folder, files, first=0):
    """Write the capture lines as ``files`` parquet files, oldest arrival first."""
    ordered = lines.orderBy("arrived_at", "source_file", "line_offset").collect()
    size = -(-len(ordered) // files)
    for i in range(files):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schemas.TWEET_LINES).coalesce(1).write.parquet(
                f"{folder}/part-{first + i:03d}")


def test_redelivered_file_changes_nothing(spark, data_root, scratch):
    lines = read_named(spark, f"{data_root}/sf0.001", "tweet_lines")
    landing = f"{scratch}/landing"
    root = f"{scratch}/replay"
    land(spark, lines, landing, 1)
    capture.run_capture_stream(spark, f"{landing}/part-*", root)
    first = sorted(map(tuple, capture.hashtag_counts(spark, root).collect()))
    tweets = sorted(map(tuple, capture.tweet_table(spark, root).collect()))
    # The same lines land again in a new file: versions already known change nothing.
    land(spark, lines, landing, 1, first=1)
    capture.run_capture_stream(spark, f"{landing}/part-*", root)
    assert sorted(map(tuple, capture.hashtag_counts(spark, root).collect())) == first
    assert sorted(map(tuple, capture.tweet_table(spark, root).collect())) == tweets
    assert first == sorted(map(tuple, hashtags.hashtag_counts(ingest.clean_tweets(lines)).collect()))


def test_windowed_counts_ignore_late_lines(spark, scratch):
    # Made-up capture lines: the same tweet in two versions, the newer one landing too late.
    def line(tid, ts, tags):
        entities = ",".join('{"text":"%s"}' % t for t in tags)
        return ('{"id":%d,"timestamp_ms":%d,"text":"x","user":{"id":1,"name":"n","followers_count":1},'
                '"retweet_count":0,"entities":{"hashtags":[%s]}}' % (tid, ts, entities))
    hour = 3_600_000
    base = datetime.datetime(2026, 3, 1)
    start = 1_772_323_200_000  # 2026-03-01T00:00:00Z in epoch milliseconds
    rows = [
        ("a", 0, line(1, start, ["x", "y"]), base + datetime.timedelta(minutes=5)),
        ("b", 0, line(1, start + 2 * hour, ["z"]), base + datetime.timedelta(hours=30)),
        ("b", 1, line(2, start + hour + 5, ["x"]), base + datetime.timedelta(hours=2)),
    ]
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, schemas.TWEET_LINES).write.parquet(landing)
    root = f"{scratch}/w"
    capture.run_capture_stream(spark, landing, root, max_lag_ms=24 * hour)
    got = sorted((r.window_start.hour, r.hashtag, r.n) for r in capture.windowed_counts(spark, root).collect())
    assert got == [(0, "x", 1), (0, "y", 1), (1, "x", 1)]


def test_windowed_and_trending_streams_equal_batch_computation(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tagloom.operators.hashtags import top_per_group, utc_hour
    from tagloom.operators.versions import latest_versions

    lines = read_named(spark, f"{data_root}/odd", "tweet_lines")
    landing = f"{scratch}/landing"
    land(spark, lines, landing, 4)
    root = f"{scratch}/windows"
    day = 86_400_000
    capture.run_capture_stream(spark, f"{landing}/part-*", root, max_lag_ms=day, max_files_per_trigger=1,
                               outputs=frozenset({capture.TWEETS, capture.WINDOWED}))
    valid = ingest.valid_tweet_rows(lines, keep=["arrived_at"])
    on_time = valid.where(F.floor(F.unix_micros("arrived_at") / 1000) - F.col("timestamp_ms") <= day)
    latest = latest_versions(on_time.select(*schemas.TWEET_COLUMNS))
    hourly = (latest.select("timestamp_ms", F.explode("hashtags").alias("hashtag"))
              .groupBy(utc_hour("timestamp_ms").alias("window_start"), "hashtag").agg(F.count(F.lit(1)).alias("n")))
    got = sorted((r.window_start, r.hashtag, r.n) for r in capture.windowed_counts(spark, root).collect())
    assert got == sorted(map(tuple, hourly.collect()))
    top = top_per_group(hourly, "window_start", 10, [F.col("n").desc(), F.col("hashtag").asc()], ["hashtag", "n"])
    assert sorted(map(tuple, capture.trending(spark, root, 10).collect())) == sorted(map(tuple, top.collect()))
