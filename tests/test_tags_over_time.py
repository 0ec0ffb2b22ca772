"""Audience summaries, level shifts, restated counts, deletions and rising triplets against exact answers."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators import audiences, ingest, level_shifts, revisions, triplets
from tagloom.operators.hashtags import utc_day
from tagloom.operators.versions import latest_versions
from tagloom.sources.tables import read_named


@pytest.mark.parametrize("days", [(1, 31), (3, 9), (30, 30)])
def test_audiences_of_a_range_of_days(spark, data_root, scratch, days):
    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.1", "tweet_records"))
    late = F.day(utc_day("timestamp_ms")) > 20
    audiences.save_daily_audiences(tweets.where(~late), f"{scratch}/days")
    audiences.save_daily_audiences(tweets.where(late), f"{scratch}/days")
    first, last = (datetime.date(2026, 3, d) for d in days)
    users, uses = defaultdict(set), Counter()
    for r in tweets.where(utc_day("timestamp_ms").between(first, last)).select("user_id", F.explode("hashtags").alias("tag")).collect():
        users[r.tag].add(r.user_id)
        uses[r.tag] += 1
    chosen = min(uses, key=lambda t: (-uses[t], t.encode()))
    rows = audiences.audience_overlap(spark, f"{scratch}/days", None, first, last).collect()
    assert {r.hashtag for r in rows} == set(users) - {chosen}
    for r in rows:
        shared, either = len(users[r.hashtag] & users[chosen]), len(users[r.hashtag] | users[chosen])
        assert abs(r.users_est - len(users[r.hashtag])) <= 0.1 * len(users[r.hashtag])
        assert abs(r.shared_est - shared) <= 0.1 * shared + 0.003 * either
    named = audiences.audience_overlap(spark, f"{scratch}/days", "never used", first, last).collect()
    assert len(named) == len(users) and not any(r.shared_est for r in named)


def cheapest_split(series, least):
    """Every split, by brute force."""
    penalty = 2 * max(1, np.mean(series)) * math.log(len(series))

    def splits(first):
        yield [(first, len(series))]
        for end in range(first + least, len(series) - least + 1):
            for rest in splits(end):
                yield [(first, end), *rest]

    cost = lambda split: sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in split) + penalty * (len(split) - 1)
    best = min(map(cost, splits(0)))
    return min((s for s in splits(0) if cost(s) <= best * (1 + 1e-9) + 1e-12), key=lambda s: (len(s), [a - b for a, b in s]))


def test_level_shifts_equal_exhaustive_search():
    pick = np.random.default_rng(4)
    for days, least in ((5, 7), (7, 7), (13, 3), (14, 7), (22, 5)):
        series = pick.integers(0, 3, (40, days)).astype(float)
        series[:20, days // 2:] += pick.integers(0, 12, (20, 1))
        series[0], series[1] = 0, 5
        assert level_shifts.best_periods(series, least) == [cheapest_split(s, least) for s in series]


def test_level_shifts_cover_every_day(spark):
    start = datetime.date(2026, 3, 1)
    rows = [(start + datetime.timedelta(d), "steady", 3) for d in range(21)] + [(start + datetime.timedelta(d), "later", 50) for d in range(10, 21)]
    got = sorted(map(tuple, level_shifts.level_shifts(spark.createDataFrame(rows, "day date, hashtag string, n bigint")).collect()))
    day = lambda d: start + datetime.timedelta(d)
    assert got == [("later", day(0), day(9), 0.0), ("later", day(10), day(20), 50.0), ("steady", day(0), day(20), 3.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_counts_equal_one_cleaning_per_report(spark, data_root, folder):
    lines = read_named(spark, f"{data_root}/{folder}", "tweet_lines")
    rows = ingest.valid_tweet_rows(lines, keep=["arrived_at"]).withColumn("us", F.unix_micros("arrived_at")).collect()
    order = lambda r: tuple(r[c] for c in schemas.TWEET_COLUMNS if c != "id")

    def counts(known, day=None):
        latest = {}
        for r in known:
            if r.id not in latest or order(r) > order(latest[r.id]):
                latest[r.id] = r
        return Counter((r.timestamp_ms // 86_400_000, t) for r in latest.values() for t in r.hashtags if day in (None, r.timestamp_ms // 86_400_000))

    final, first = counts(rows), Counter()
    for day in {r.timestamp_ms // 86_400_000 for r in rows}:
        first += counts([r for r in rows if r.us < ((day + 1) * 24 + 1) * 3_600_000_000], day)
    got = {((r.day - datetime.date(1970, 1, 1)).days, r.hashtag): (r.first_n, r.final_n) for r in revisions.restated_daily_counts(lines).collect()}
    assert got == {k: (first[k], final[k]) for k in first | final} and any(a != b for a, b in got.values())


def test_deletions_and_their_spread(spark):
    # Made-up capture lines: tweet 1 is deleted between its versions, tweet 2 before any, tweet 3 at no usable time.
    def tweet(i, at, retweets, *tags):
        marks = ",".join('{"text":"%s"}' % t for t in tags)
        return ('{"id":%d,"timestamp_ms":%d,"text":"x","user":{"id":1,"name":"n","followers_count":1},"retweet_count":%d,'
                '"entities":{"hashtags":[%s]}}' % (i, at, retweets, marks))
    notice = lambda i, at: '{"delete":{"status":{"id":%d},"timestamp_ms":%s}}' % (i, at)
    texts = [tweet(1, 10, 4, "a"), tweet(1, 20, 6, "a"), tweet(1, 40, 9, "a", "b", "b"), notice(1, 35), notice(1, '"30"'), notice(1, 50),
             tweet(2, 10, 5, "a"), notice(2, 5), tweet(3, 10, 5, "a"), notice(3, '"soon"'), tweet(4, 10, 5, "a", "c"), notice(99, 5)]
    lines = spark.createDataFrame([("f", i, t, datetime.datetime(2026, 3, 1)) for i, t in enumerate(texts)], schemas.TWEET_LINES)
    assert {tuple(r) for r in revisions.hashtag_deletions(lines).collect()} == {("a", 4, 3, 6), ("b", 1, 1, 6), ("c", 1, 0, 0)}


def test_rising_triplets(spark):
    sets = lambda rows: spark.createDataFrame([(i, f"u{i}", tags) for i, tags in rows], schemas.USER_HASHTAGS)
    before = sets([(i, ["a", "b", "c"] if i < 5 else ["a", "b"]) for i in range(12)])
    after = sets([(i, ["a", "b", "c", "d"] if i < 9 else ["a", "b"]) for i in range(12)] + [(99, ["a", "rare", "b"])])
    got = [tuple(r) for r in triplets.rising_triplets(before, after, 3, 5).orderBy("rank").collect()]
    assert got == [(1, "a", "b", "d", 0, 9, 9), (2, "a", "c", "d", 0, 9, 9), (3, "b", "c", "d", 0, 9, 9)]
    assert (4, "a", "b", "c", 5, 9, 4) in [tuple(r) for r in triplets.rising_triplets(before, after, 9, 5).collect()]
    assert triplets.rising_triplets(after, after, 3, 5).collect() == []


def test_rising_triplets_leave_out_tags_that_gain_too_little(spark, monkeypatch):
    monkeypatch.setattr(triplets, "FIRST_TAGS", 4)
    spelled_out = []
    counts = triplets._triplet_counts
    monkeypatch.setattr(triplets, "_triplet_counts", lambda tags, by: spelled_out.append(tags) or counts(tags, by))
    many = [f"t{i:02}" for i in range(40)]
    sets = lambda rows: spark.createDataFrame([(i, None if i == 7 else f"u{i}", tags) for i, tags in rows], schemas.USER_HASHTAGS)
    before = sets([(i, ["a", "b"] + many * (i < 3)) for i in range(12)])
    after = sets([(i, ["a", "b", "c"] + ["d"] * (i > 5) + many * (i < 4)) for i in range(12)])
    got = [tuple(r) for r in triplets.rising_triplets(before, after, 2, 2).orderBy("rank").collect()]
    assert got == [(1, "a", "b", "c", 0, 12, 12), (2, "a", "b", "d", 0, 6, 6)]
    assert max(len(r.hashtags) for r in spelled_out[-1].collect()) == 4
