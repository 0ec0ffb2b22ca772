"""Daily loads and deletions; all capture lines are made up for the tests."""

import datetime

from tagloom import schemas
from tagloom.operators import ingest
from tagloom.plans import upkeep
from tagloom.sources.tables import read_named, read_table


def tweet(tweet_id, time, text, tag="x"):
    return ('{"id":%d,"timestamp_ms":%d,"text":"%s","user":{"id":%d,"name":"n","followers_count":1},'
            '"retweet_count":0,"entities":{"hashtags":[{"text":"%s"}]}}' % (tweet_id, time, text, tweet_id * 10, tag))


def landed(spark, *lines):
    """Capture lines given as (day of March, line)."""
    return spark.createDataFrame(
        [("f", i, line, datetime.datetime(2026, 3, day, 12)) for i, (day, line) in enumerate(lines)], schemas.TWEET_LINES)


def test_each_day_logs_what_it_changed(spark, scratch):
    lines = landed(
        spark, (1, tweet(1, 5, "a")), (1, tweet(2, 5, "a")), (1, "broken"), (1, tweet(1, 5, "a")),
        (2, tweet(1, 4, "older")), (2, tweet(2, 5, "a")),
        (4, tweet(1, 6, "newer")), (4, tweet(1, 7, "newest")), (4, tweet(3, 1, "a")), (5, "<html>"))
    rows = upkeep.load_by_day(spark, lines, f"{scratch}/table", f"{scratch}/log").orderBy("load_date").collect()
    assert [(r.load_date.day, *r[1:]) for r in rows] == [
        (1, 4, 1, 2, 0, 2), (2, 2, 0, 0, 0, 2), (4, 3, 0, 1, 1, 3), (5, 1, 1, 0, 0, 3)]
    current = lambda: sorted(map(tuple, upkeep.tweet_table(f"{scratch}/table").read(spark).select(*schemas.TWEET_COLUMNS).collect()))
    before = current()
    assert before == sorted(map(tuple, ingest.clean_tweets(lines).collect()))
    upkeep.load_day(spark, lines.where("line_offset < 4"), datetime.date(2026, 3, 1), f"{scratch}/table", f"{scratch}/log")
    assert current() == before
    assert sorted(map(tuple, upkeep.load_log(spark, f"{scratch}/log").collect())) == list(map(tuple, rows))


def test_a_load_saves_only_what_it_changed(spark, scratch):
    lines = landed(spark, *[(1, tweet(i, 5, "a")) for i in range(200)], *[(day, tweet(i, day, "b")) for day in (2, 6, 7) for i in range(190, 210)])
    rows = upkeep.load_by_day(spark, lines, f"{scratch}/table", f"{scratch}/log").orderBy("load_date").collect()
    assert [tuple(r[3:]) for r in rows] == [(200, 0, 200), (10, 0, 210), (0, 20, 210), (0, 20, 210)]
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{scratch}/table")
    assert files.count() == 250


def test_deleted_tweets_never_come_back(spark, scratch):
    lines = landed(
        spark, (1, '{"delete":{"status":{"id":1}}}'), (2, tweet(1, 5, "a", "gone")), (2, tweet(2, 5, "a", "gone")),
        (2, tweet(3, 5, "a", "stays")), (3, ' {"delete":{"status":{"id":"+2","user_id":7}}}\t'), (4, tweet(2, 9, "later", "gone")),
        (5, '{"delete":{"status":{"id":true}}}'), (5, '{"delete":{"status":3}}'), (5, '{"delete":{"status":{"id":3}}} x'),
        (5, '{"delete":{"status":{"id":99}}}'), (5, '{"delete":{"status":{"id":3,"id":3}}}'), (5, '{"delete":[{"status":{"id":3}}]}'))
    assert [r.id for r in upkeep.purge_deleted(spark, lines, f"{scratch}/purged").collect()] == [3]
    assert [tuple(r) for r in read_table(spark, f"{scratch}/purged/hashtag_counts").collect()] == [("stays", 1)]
    assert [r.user_id for r in read_table(spark, f"{scratch}/purged/user_hashtags").collect()] == [30]
    assert {r.id for r in read_table(spark, f"{scratch}/purged/deleted_ids").collect()} == {1, 2, 99}


def test_purge_without_notices_is_the_cleaned_table(spark, data_root, scratch):
    lines = read_named(spark, f"{data_root}/sf0.001", "tweet_lines").where("line not like '%delete%'")
    purged = upkeep.purge_deleted(spark, lines, f"{scratch}/purged")
    assert sorted(map(tuple, purged.collect())) == sorted(map(tuple, ingest.clean_tweets(lines).collect()))
