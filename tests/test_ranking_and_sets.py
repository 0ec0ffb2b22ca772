"""Top-K ties, user hashtag sets and case folding, triplets and the popularity boundary."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators import hashtags, triplets


def counts_frame(spark, pairs):
    return spark.createDataFrame(pairs, schemas.HASHTAG_COUNTS)


TIES = [("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)]


@pytest.mark.parametrize("k, expected", [
    (0, []),
    (2, [(1, "a", 5), (2, "b", 5)]),
    (10, [(1, "a", 5), (2, "b", 5), (3, "c", 3), (4, "d", 3), (5, "e", 1)]),
])
def test_top_hashtags_keeps_ties(spark, k, expected):
    assert [tuple(r) for r in hashtags.top_hashtags(counts_frame(spark, TIES), k).collect()] == expected


@pytest.mark.parametrize("k, expected", [
    (0, []),
    (2, [(1, "b", 5), (2, "d", 3)]),
    (10, [(1, "b", 5), (2, "d", 3), (3, "e", 1)]),
])
def test_top_hashtags_as_coded_keeps_one_tag_per_count(spark, k, expected):
    assert [tuple(r) for r in hashtags.top_hashtags_as_coded(counts_frame(spark, TIES), k).collect()] == expected


@pytest.mark.parametrize("k", [-1, 2.5, "3", True])
def test_bad_k_is_rejected(spark, k):
    with pytest.raises((ValueError, TypeError)):
        hashtags.top_hashtags(counts_frame(spark, TIES), k)


def tweets_frame(spark, rows):
    full = [(i, 1000 + i, "t", uid, name, 1, False, 0, tags) for i, (uid, name, tags) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TWEETS)


def user_sets_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_HASHTAGS)


def test_popularity_boundary_is_strict(spark):
    rows = []
    for tag, n in [("p100", 100), ("p101", 101), ("p102", 102), ("p250", 250)]:
        rows += [(i, f"user {i}", [tag]) for i in range(n)]
    merged = {}
    for uid, name, tags in rows:
        merged.setdefault((uid, name), []).extend(tags)
    frame = user_sets_frame(spark, [(u, n, sorted(t)) for (u, n), t in merged.items()])
    edges = triplets.popular_edges(triplets.hashtag_user_edges(frame), 100)
    got = {r.hashtag: r.n for r in edges.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"p101": 101, "p102": 102, "p250": 250}


def test_triplets_match_brute_force(spark):
    # Made-up users: one renamed, one with duplicate labels after folding, one with two tags.
    rows = [
        (1, "Ann", ["a", "b", "c", "d"]), (1, "ann", ["a", "b", "c"]), (2, "Bo", ["b", "c", "d", "e"]),
        (3, "Cy", ["a", "e"]), (4, "Di", ["a", "b", "c", "d", "e"]),
    ]
    frame = user_sets_frame(spark, rows)
    got_rows = sorted(tuple(r) for r in triplets.user_hashtag_triplets(frame, threshold=0).collect())
    expected_rows = sorted((*combo, uid, name) for uid, name, tags in rows for combo in combinations(sorted(tags), 3))
    assert got_rows == expected_rows
    groups = {(r.tag1, r.tag2, r.tag3): [tuple(u) for u in r.users]
              for r in triplets.users_by_triplet(triplets.user_hashtag_triplets(frame, 0)).collect()}
    assert groups[("a", "b", "c")] == [(1, "Ann"), (4, "Di")]
    counts = {(r.tag1, r.tag2, r.tag3): r.n
              for r in triplets.triplet_user_counts(triplets.user_hashtag_triplets(frame, 0)).collect()}
    assert counts == {k: len(v) for k, v in groups.items()}
    per_user = triplets.popular_hashtags_by_user(frame, 0)
    direct = {(r.tag1, r.tag2, r.tag3): [tuple(u) for u in r.users]
              for r in triplets.popular_triplet_groups(per_user).collect()}
    assert direct == groups
    direct_counts = {(r.tag1, r.tag2, r.tag3): r.n for r in triplets.popular_triplet_counts(per_user).collect()}
    assert direct_counts == counts


def test_one_user_with_300_tags_gives_all_combinations(spark):
    frame = user_sets_frame(spark, [(1, "heavy", [f"t{i:03d}" for i in range(300)])])
    assert triplets.hashtag_triplets(frame).count() == 300 * 299 * 298 // 6


def test_threshold_sweep_has_every_threshold(spark):
    frame = user_sets_frame(spark, [(i, "u", ["a", "b", "c"] if i % 2 else ["a"]) for i in range(30)])
    rows = {r.threshold: r for r in triplets.threshold_sweep(frame).collect()}
    assert sorted(rows) == triplets.SWEEP_THRESHOLDS
    assert (rows[10].popular_tags, rows[10].users_3, rows[10].triplet_rows, rows[10].max_p) == (3, 15, 15, 3)
    assert (rows[50].popular_tags, rows[50].users_3, rows[50].triplet_rows, rows[50].max_p) == (0, 0, 0, 0)


def test_bursts_match_brute_force(spark, data_root):
    from collections import Counter

    from tagloom.operators.versions import latest_versions
    from tagloom.sources.tables import read_named

    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.01", "tweet_records"))
    hourly = Counter()
    for r in tweets.collect():
        for t in r.hashtags:
            hourly[(r.timestamp_ms // 3_600_000, t)] += 1
    hours = sorted(h for (h, _), n in hourly.items() for _ in range(n))
    start = hours[-(-len(hours) // 1000) - 1]
    expected = set()
    for (h, t), n in hourly.items():
        baseline = sum(hourly.get((h - d, t), 0) for d in range(1, 25)) / 24.0
        if n >= 2 and n / (baseline + 1) >= 1.5 and h >= start + 24:
            expected.add((h, t, n))
    got = {(int(r.hour.timestamp()) // 3600, r.hashtag, r.n) for r in hashtags.bursts(tweets, 2, 1.5).collect()}
    assert got == expected and got
