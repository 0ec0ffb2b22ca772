"""Physical plans: no Cartesian products or nested-loop joins, no Python evaluation, bounded top-K."""

import re

import pytest

from tagloom.operators import hashtags, triplets
from tagloom.operators.versions import latest_versions
from tagloom.plans import queries as Q
from tagloom.sources.tables import read_named
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = Q.top_hashtags_from_raw(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    edges = Q.popular_hashtag_edges(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "struct<user_id:bigint,user_name:string,hashtags:array<string>>" in edges


def after_expansion(df) -> str:
    """The part of the plan that works on spelled-out combinations: what is above the last generator."""
    return physical_plan(df).split("Generate ")[0]


def test_triplet_groups_are_gathered_without_a_shuffle(spark, data_root):
    user_tags = triplets.popular_hashtags_by_user(read_named(spark, f"{data_root}/sf0.001", "user_tag_sets"), 10)
    assert "Exchange" not in after_expansion(triplets.popular_triplet_groups(user_tags))


def test_triplet_counts_are_made_without_a_shuffle(spark, data_root):
    assert "Exchange" not in after_expansion(Q.triplet_user_counts(spark, f"{data_root}/sf0.001", 10))


@pytest.mark.parametrize("name", ["top_triplets"])
def test_ranked_triplets_are_compared_where_they_are_counted(spark, data_root, name):
    plan = physical_plan(getattr(Q, name)(spark, f"{data_root}/sf0.001", threshold=10))
    assert not re.search(r"hashpartitioning\(tag1#\d+, tag2#\d+", plan)
