"""Itemsets, rules, similar users, components, co-occurrence ranking and sketches against brute force."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tagloom.operators import cooccurrence, graph, mining, sketches
from tagloom.sources.tables import read_named
from tagloom.operators.versions import latest_versions


def plain_sets(user_sets):
    merged = {}
    for r in user_sets.collect():
        merged.setdefault((r.user_id, r.user_name), set()).update(r.hashtags)
    return merged


@pytest.fixture(scope="module")
def odd_sets(spark, data_root):
    return read_named(spark, f"{data_root}/odd", "user_tag_sets")


def test_frequent_itemsets_match_brute_force(spark, odd_sets):
    sets = plain_sets(odd_sets)
    support = Counter()
    for tags in sets.values():
        for size in (1, 2, 3):
            support.update(combinations(sorted(tags), size))
    expected = {items: n for items, n in support.items() if n >= 20}
    got = {tuple(r["items"]): r.support for r in mining.frequent_itemsets(odd_sets, 20, 3).collect()}
    assert got == expected


def test_itemsets_of_four_tags(spark):
    rows = [(i, "u", ["a", "b", "c", "d"] if i < 3 else ["a", "b", "c"] if i < 5 else ["a", "e"]) for i in range(9)]
    sets = spark.createDataFrame(rows, "user_id bigint, user_name string, hashtags array<string>")
    got = {tuple(r["items"]): r.support for r in mining.frequent_itemsets(sets, 2, 4).collect()}
    support = Counter(items for *_, tags in rows for size in (1, 2, 3, 4) for items in combinations(tags, size))
    assert got == {items: n for items, n in support.items() if n >= 2} and got["a", "b", "c", "d"] == 3


def test_itemsets_of_single_users_are_never_saved(odd_sets, monkeypatch):
    saved, save = [], mining.checkpointed
    monkeypatch.setattr(mining, "checkpointed", lambda df: saved.append(df.columns) or save(df))
    found = {len(r["items"]) for r in mining.frequent_itemsets(odd_sets, 10, 4).collect()}
    assert {1, 2, 3} <= found
    assert not [columns for columns in saved if {"items", "user_id"} <= set(columns)]


def test_association_rules_match_brute_force(spark, odd_sets):
    sets = plain_sets(odd_sets)
    itemsets = mining.frequent_itemsets(odd_sets, 20, 3)
    supports = {tuple(r["items"]): r.support for r in itemsets.collect()}
    users = len(sets)
    expected = {}
    for s, n in supports.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(t for t in s if t != y)
            confidence = n / supports[x]
            if confidence >= 0.3:
                expected[(x, y)] = (n, round(confidence, 9), round(confidence / (supports[(y,)] / users), 9))
    got = {(tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 9))
           for r in mining.association_rules(itemsets, users, 0.3).collect()}
    assert got == expected and got


def test_similar_users_match_brute_force(spark, odd_sets):
    sets = {k: v for k, v in plain_sets(odd_sets).items() if v}
    expected = set()
    for (a, sa), (b, sb) in combinations(sorted(sets.items()), 2):
        shared = len(sa & sb)
        jaccard = shared / len(sa | sb)
        if shared >= 2 and jaccard >= 0.4:
            expected.add((*a, *b, shared, round(jaccard, 9)))
    got = {(r.user_id_a, r.user_name_a, r.user_id_b, r.user_name_b, r.shared, round(r.jaccard, 9))
           for r in mining.similar_users(odd_sets, 0.4, 2).collect()}
    assert got == expected and got


@pytest.mark.parametrize("min_jaccard, min_shared", [(0.5, 3), (0.25, 1), (0.8, 2), (1.0, 1)])
def test_similar_users_of_all_set_sizes(spark, min_jaccard, min_shared):
    draw = np.random.default_rng(7)
    rows = [(i, "u", [f"t{t}" for t in set(draw.zipf(1.3, size).clip(max=60).tolist())]) for i, size in enumerate([3, 6, 9, 14, 25, 90, 200] * 25)]
    user_sets = spark.createDataFrame(rows + [(900, "u", rows[5][2]), (900, "v", rows[5][2])], "user_id bigint, user_name string, hashtags array<string>")
    expected = {(*a, *b, len(sa & sb)) for (a, sa), (b, sb) in combinations(sorted(plain_sets(user_sets).items()), 2)
                if len(sa & sb) >= min_shared and len(sa & sb) / len(sa | sb) >= min_jaccard}
    got = [tuple(r)[:5] for r in mining.similar_users(user_sets, min_jaccard, min_shared).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0


def test_similar_users_are_found_without_shuffling_candidates(spark, odd_sets):
    plan = mining.similar_users(odd_sets)._jdf.queryExecution().executedPlan().toString()
    assert "user_id_a" in plan and plan.count("Join") <= 2 and "HashAggregate" not in plan


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_user_tag_components_match_union_find(spark, odd_sets):
    rows = odd_sets.collect()
    by_tag = {}
    for r in rows:
        for t in r.hashtags:
            by_tag.setdefault(t, []).append(r.user_id)
    pairs = [(ids[0], other) for ids in by_tag.values() for other in ids[1:]]
    roots = union_find(pairs, {r.user_id for r in rows})
    sizes = Counter(roots.values())
    expected = {n: (root, sizes[root]) for n, root in roots.items()}
    got = {r.user_id: (r.component, r.size) for r in graph.user_tag_components(odd_sets).collect()}
    assert got == expected


def test_triplet_communities_match_union_find(spark, data_root):
    groups = read_named(spark, f"{data_root}/odd", "triplet_groups")
    rows = groups.collect()
    pairs, nodes, per_user = [], set(), Counter()
    for r in rows:
        ids = sorted({u.user_id for u in r.users})
        nodes.update(ids)
        per_user.update(ids)
        pairs += [(ids[0], other) for other in ids[1:]]
    roots = union_find(pairs, nodes)
    sizes = Counter(roots.values())
    expected = {n: (root, sizes[root], per_user[n]) for n, root in roots.items()}
    got = {r.user_id: (r.component, r.size, r.triplets) for r in graph.triplet_user_communities(groups).collect()}
    assert got == expected


def test_cooccurrence_rank_matches_dense_solution(spark, data_root):
    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.001", "tweet_records"))
    got = {r.hashtag: r.score for r in cooccurrence.cooccurrence_rank(spark, tweets).collect()}
    tag_sets = [sorted(set(r.hashtags)) for r in tweets.collect()]
    names = sorted({t for s in tag_sets for t in s})
    index = {t: i for i, t in enumerate(names)}
    m = len(names)
    w = np.zeros((m, m))
    for s in tag_sets:
        for a, b in combinations(s, 2):
            w[index[a], index[b]] += 1
            w[index[b], index[a]] += 1
    out = w.sum(axis=1)
    d = 0.85
    r = np.full(m, 1.0 / m)
    for _ in range(2000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - d) / m + d * (flow + r[out == 0].sum() / m)
    assert set(got) == set(names)
    assert max(abs(got[t] - r[index[t]]) / r[index[t]] for t in names) < 1e-6
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_heavy_hitters_meet_their_guarantees(spark, data_root):
    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.01", "tweet_records"))
    exact = Counter(t for r in tweets.collect() for t in r.hashtags)
    total = sum(exact.values())
    phi, eps = 0.005, 0.002
    got = {r.hashtag: r.n_est for r in sketches.heavy_hitters(tweets.repartition(5), phi, eps).collect()}
    for tag, n in exact.items():
        if n >= phi * total:
            assert tag in got
        if n < (phi - eps) * total:
            assert tag not in got
    for tag, n_est in got.items():
        assert abs(exact[tag] - n_est) <= eps * total


def test_quantiles_meet_their_guarantees(spark, data_root):
    sets = read_named(spark, f"{data_root}/sf0.01", "user_tag_sets")
    sizes = sorted(len(r.hashtags) for r in sets.collect())
    n = len(sizes)
    for row in sketches.approx_set_size_quantiles(sets).collect():
        below = sum(1 for s in sizes if s < row.tags)
        at_most = sum(1 for s in sizes if s <= row.tags)
        assert row.tags in sizes
        assert below <= (row.q + 0.001) * n and at_most >= (row.q - 0.001) * n
        if row.q == 1.0:
            assert row.tags == sizes[-1]


def test_sample_is_seeded_and_scaled(spark, data_root):
    tweets = latest_versions(read_named(spark, f"{data_root}/sf0.01", "tweet_records"))
    first = sorted(map(tuple, sketches.sampled_counts(tweets, 0.5, 3).collect()))
    again = sorted(map(tuple, sketches.sampled_counts(tweets.repartition(3), 0.5, 3).collect()))
    assert first == again
    everything = {r.hashtag: r.n_est for r in sketches.sampled_counts(tweets, 1.0, 3).collect()}
    exact = Counter(t for r in tweets.collect() for t in r.hashtags)
    assert everything == {t: float(n) for t, n in exact.items()}


def test_reach_estimates_are_close(spark, data_root):
    sets = read_named(spark, f"{data_root}/sf0.01", "user_tag_sets")
    exact = {}
    for r in sets.collect():
        for t in set(r.hashtags):
            exact.setdefault(t, set()).add(r.user_id)
    got = {r.hashtag: r.users_est for r in sketches.approx_user_reach(sets).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[t] - len(ids)) / len(ids) for t, ids in exact.items())
    assert errors[int(0.95 * len(errors)) - 1] <= 0.10 and errors[-1] <= 0.25

