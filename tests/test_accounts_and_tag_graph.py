"""Accounts and tag graph: gap boundaries, hot tags, sequences and cores against brute force.

All tweets are made up for the tests.
"""

import random
from collections import defaultdict

from tagloom import schemas
from tagloom.operators import accounts, tag_graph


def tweets(spark, rows):
    """Versions of tweets from (id, time, account, tags)."""
    return spark.createDataFrame([(i, at, "t", user, "n", 1, False, 0, tags) for i, at, user, tags in rows], schemas.TWEETS)


def test_session_boundaries(spark):
    rows = [(1, 1000, 1, ["a"]), (1, 9000, 1, ["a", "b"]), (2, 1999, 1, ["b"]), (3, 2999, 1, []), (4, 500, 2, [])]
    got = {tuple(r) for r in accounts.posting_sessions(tweets(spark, rows), 1000).collect()}
    assert got == {(1, 1000, 1999, 2, 2), (1, 2999, 2999, 1, 0), (2, 500, 500, 1, 0)}


def test_coordination_in_a_hot_tag(spark):
    pick = random.Random(5)
    rows = [(i, pick.randrange(20_000), pick.randrange(12), pick.sample(["hot", "x", "y"], pick.choice([1, 1, 2]))) for i in range(400)]
    for window in (0, 37, 250):
        found = defaultdict(lambda: (set(), set(), set()))
        for i, t, a, tags in rows:
            for j, u, b, others in rows:
                if a < b and abs(t - u) <= window and set(tags) & set(others):
                    for held, new in zip(found[a, b], ({i}, {j}, set(tags) & set(others))):
                        held |= new
        expected = {(*k, len(i), len(j), len(t)) for k, (i, j, t) in found.items() if len(i) > 1 and len(j) > 1}
        assert {tuple(r) for r in accounts.coordinated_accounts(tweets(spark, rows), window).collect()} == expected


def test_many_matches_are_spread_over_many_tasks(spark):
    rows = [(i, 0, i % 700, ["hot"]) for i in range(1400)] + [(5000, 0, 9999, ["hot"])]
    pairs = accounts.coordinated_accounts(tweets(spark, rows))
    assert pairs.rdd.getNumPartitions() == 3 * 1400 ** 2 // 1_000_000 + 1
    assert pairs.distinct().count() == 700 * 699 // 2 and {tuple(r) for r in pairs.select("tweets_a", "tweets_b", "tags").distinct().collect()} == {(2, 2, 1)}


def test_clustering_of_a_star_with_one_triangle(spark):
    rows = [(i, 0, 1, ["hub", f"t{i}"]) for i in range(200)] + [(900, 0, 1, ["t1", "t2", "t2"]), (901, 0, 1, ["alone"])]
    got = {r.hashtag: (r.neighbours, r.triangles, r.clustering) for r in tag_graph.clustering(tweets(spark, rows)).collect()}
    assert got["hub"] == (200, 1, 1 / 19900) and got["t1"] == (2, 1, 1.0) and got["t5"] == (1, 0, None) and got["alone"] == (0, 0, None)


def test_core_numbers_equal_peeling(spark):
    pick = random.Random(7)
    edges = {(a, b) for a, b in ((pick.randrange(40), int(40 * pick.random() ** 2)) for _ in range(260))} | {(0, k) for k in range(40)}
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        expected[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    assert {r.node: r.core for r in tag_graph.core_numbers(spark.createDataFrame(list(edges), "a int, b int")).collect()} == expected


def test_core_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    saved = []
    keep = tag_graph.checkpointed
    monkeypatch.setattr(tag_graph, "checkpointed", lambda df: saved.append(df.dtypes) or keep(df))
    sets = spark.createDataFrame([(i, "u", ["a", "b"]) for i in range(3)], "user_id bigint, user_name string, hashtags array<string>")
    found = {tuple(r) for r in tag_graph.audience_cores(sets).collect()}
    assert found == {("tag", "a", 2), ("tag", "b", 2), *[("user", str(i), 2) for i in range(3)]}
    assert [("node", "int"), ("other", "int")] in saved
