"""Hard negatives, vector groups and the conversation trie against brute force, odd rows included.

All vectors and chat turns are made up for the tests.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import conversation_trie, hard_negatives, vector_groups

VECTORS = "vec_id bigint, label int, embedding array<double>, n bigint, line string, row string, cell int, id int"
ODD = [(900, 1, None), (901, None, [1.0] * 12), (902, 1, [0.0] * 12), (903, 1, [float("nan")] * 12), (904, 1, [None, 1.0]),
       (905, 1, [float("inf")] * 12), (None, 1, [1.0] * 12), (906, 2, []), (907, 1, [1.0, 2.0]), (908, 1, [1e200] * 12)]


def vectors(spark, rows):
    """A table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x", "y", 2, 3) for r in rows], VECTORS)


def clouds(seed, n, spread, dims=12, centres=5):
    """Rows of two labels around a few centres, the last ten repeated exactly."""
    pick = np.random.default_rng(seed)
    middle = pick.standard_normal((centres, dims))
    points = middle[np.arange(n) % centres] + spread * pick.standard_normal((n, dims))
    rows = [(i, int(i % centres % 2), [float(x) for x in p]) for i, p in enumerate(points)]
    return rows + [(n + i, label, vector) for i, (_, label, vector) in enumerate(rows[-10:])]


def test_negatives_equal_brute_force(spark):
    rows = clouds(1, 300, 0.8)
    got = {tuple(r) for r in hard_negatives.mine(vectors(spark, rows), F.col("vec_id") % 20 == 0, codewords=4).collect()}
    points = {i: np.floor(256 * np.array(v)) for i, _, v in rows}
    labels, expected = {i: label for i, label, _ in rows}, set()
    for a in range(0, len(rows), 20):
        ranked = sorted(((int(points[i] @ points[a]), -i) for i in points if i != a), reverse=True)
        for score, p in [x for x in ranked if labels[-x[1]] == labels[a]][:5]:
            negatives = [x for x in ranked if labels[-x[1]] != labels[a] and 80 * score <= 100 * x[0] <= 100 * score][:5]
            expected |= {(a, -p, k, -i, score, s) for k, (s, i) in enumerate(negatives, 1)}
    assert got == expected and got


def test_search_stops_early_where_bounds_allow():
    points = np.repeat(np.eye(4) * 100, 5000, axis=0)
    books = [hard_negatives.fit_codebook(half, 4) for half in np.split(points, [2], axis=1)]
    index = hard_negatives.MultiIndex(points, books)
    visited = []
    for rows, scores, bound in index.visit(points[0]):
        visited += list(rows)
        if bound < scores.max():
            break
    assert len(visited) < len(points) and {0, 4999} <= set(visited)


@pytest.mark.parametrize("spread", [0.05, 0.25, 0.4])
def test_links_match_brute_force(spark, spread):
    rows = clouds(2, 400, spread)
    got = {r.vec_id: r for r in vector_groups.link_vectors(vectors(spark, rows)).collect()}
    units = np.array([v for *_, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for _, label, _ in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = linked.sum(1)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum() > 0
    first = np.arange(len(rows))
    while (new := np.where(linked, first, len(rows)).min(1, initial=len(rows), where=linked)).size and (np.minimum(new, first) < first).any():
        first = np.minimum(new, first)
    if found.sum() == links.sum():
        assert [got[i].component_id for i in range(len(rows))] == list(first)


def test_odd_vectors(spark):
    rows = ODD + [(1, 1, [1.0] * 12), (1, 1, [1.0] * 12), (2, 1, [2.0] * 12)]
    linked = vector_groups.link_vectors(vectors(spark, rows)).collect()
    assert len(linked) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in linked if r.n_links} == {(1, 3, 1, True), (2, 3, 1, False), (908, 3, 1, False)}
    small = [r for r in rows if r[0] != 908]
    mined = hard_negatives.mine(vectors(spark, small + [(3, 2, [0.9] * 12)]), F.col("vec_id") == 1).collect()
    assert {(r.positive_id, r.negative_id) for r in mined} == {(902, 906)}  # both score 0
    empty = vectors(spark, rows).limit(0)
    assert vector_groups.link_vectors(empty).collect() == [] == hard_negatives.mine(empty, F.lit(True)).collect()


def expected_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    children = lambda node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node]
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                  sum(not children(m) for m in below(node)), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below(node) if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("equal", [0, 40])
def test_trie_equals_brute_force(spark, equal):
    pick = np.random.default_rng(3)
    conversations = {c: [("user" if i % 2 else "bot", "ßx"[:pick.integers(0, 3)]) for i in range(pick.integers(0, 6))] for c in range(60)}
    conversations |= {100 + c: conversations[7] for c in range(equal)}
    conversations[99] = [("user", "long")] * 150
    rows = [(c, i, role, text, c) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key bigint").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = conversation_trie.build_trie(turns, ids, shard_turns=50).collect()
    assert {tuple(r) for r in got} == expected_trie(conversations) and len(got) == len({tuple(r) for r in got})


def test_odd_turns(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 0, "user", "a"), (None, 0, "user", "a")]
    got = {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie.build_trie(spark.createDataFrame(rows, schema)).collect()}
    assert (1, 0, 2) in got and all(r[0] in (1, 2) for r in got)
    empty = spark.createDataFrame([], schema)
    assert conversation_trie.build_trie(empty).collect() == []
    only_ids = conversation_trie.build_trie(empty, spark.createDataFrame([(5,), (3,)], "conv_id bigint")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only_ids] == [(3, 0, 2, 1)]
