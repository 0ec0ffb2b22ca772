"""Connected components of bipartite graphs, by label propagation through hub nodes.

Users are linked through shared hubs (a tag, or a triplet row).  Linking users pairwise
inside a hub would emit every pair of a hub's members, quadratic for a tag held by half of
all users; instead labels travel user -> hub -> user.  Each round is two aggregates (the
smallest label per hub, then per user), both combined map-side, so a hot hub is reduced in
every task before its rows meet.  Labels are checkpointed every round, which keeps lineage
one round long; rounds continue until no label changes, about half the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import checkpointed


def components(nodes: DataFrame, memberships: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Component of every node: the smallest node id connected to it through shared hubs.

    ``nodes`` has one column ``node`` (of any ordered type) listing every node, including isolated ones;
    ``memberships`` has ``node`` and ``hub`` (any type), one row per node in a hub.
    Returns ``node, component``.
    """
    members = checkpointed(memberships.select("node", "hub").distinct())
    labels = checkpointed(nodes.select("node").distinct().select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        # Checkpointed, so that the join below can split the members of a hot hub.
        hub_label = checkpointed(members.join(labels, "node")
                                 .groupBy("hub").agg(F.min("label").alias("hub_label")))
        offered = (members.join(hub_label, "hub")
                   .groupBy("node").agg(F.min("hub_label").alias("offered")))
        updated = checkpointed(labels.join(offered, "node", "left")
                               .select("node", F.least("label", F.coalesce("offered", "label")).alias("label"),
                                       (F.coalesce("offered", "label") < F.col("label")).alias("changed")))
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def with_sizes(assignment: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes per component."""
    sizes = assignment.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return assignment.join(sizes, "component").select("node", "component", "size")


def user_tag_components(user_sets: DataFrame) -> DataFrame:
    """Components of user ids linked by shared tags (all names of an id are one node)."""
    nodes = user_sets.select(F.col("user_id").alias("node"))
    members = user_sets.select(F.col("user_id").alias("node"), F.explode("hashtags").alias("hub"))
    return with_sizes(components(nodes, members)).select(
        F.col("node").alias("user_id"), "component", "size")


def triplet_user_communities(triplet_groups: DataFrame) -> DataFrame:
    """Components of user ids linked by sharing a triplet row, with each id's row count."""
    members = triplet_groups.select(F.struct("tag1", "tag2", "tag3").alias("hub"),
                                    F.explode("users").alias("u")).select(
        F.col("u.user_id").alias("node"), "hub").distinct()
    nodes = members.select("node")
    rows_per_user = members.groupBy("node").agg(F.count(F.lit(1)).alias("triplets"))
    return (with_sizes(components(nodes, members))
            .join(rows_per_user, "node")
            .select(F.col("node").alias("user_id"), "component", "size", "triplets"))
