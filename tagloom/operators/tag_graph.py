"""The graph of tags used together in tweets: clustering of each tag, and cores of the tag-user graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.learning import dense_ids
from tagloom.operators.triplets import combinations2
from tagloom.session import checkpointed


def clustering(tweets: DataFrame) -> DataFrame:
    """Per tag: its companions, and how many pairs of them are used together as well.

    Two tags are linked when a tweet holds both.  Returns ``hashtag, neighbours, triangles,
    clustering`` (the linked share of all pairs of neighbours; null with fewer than two).

    Every link points from its tag with fewer neighbours to the one with more.  A triangle is then
    found once, from the tag with the fewest, and even a tag linked to all others has few links going
    out, so it never pairs up all its neighbours.
    """
    tag_sets = tweets.select("id", F.array_sort(F.array_distinct(F.array_compact("hashtags"))).alias("tags"))
    links = checkpointed(combinations2(tag_sets, [], "tags").distinct())
    degrees = checkpointed(links.select(F.explode(F.array("tag1", "tag2")).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    ranks = [degrees.select(F.col("tag").alias(t), F.struct("n", "tag").alias(f"{t}_rank")) for t in ("tag1", "tag2")]
    out = checkpointed(links.join(ranks[0], "tag1").join(ranks[1], "tag2")
                       .select(F.least("tag1_rank", "tag2_rank").alias("low"), F.greatest("tag1_rank", "tag2_rank").alias("high")))
    wedges = (out.join(out.withColumnRenamed("high", "other"), "low").where(F.col("high") < F.col("other")))
    closed = wedges.join(out.select(F.col("low").alias("high"), F.col("high").alias("other")), ["high", "other"])
    triangles = (closed.select(F.explode(F.array("low.tag", "high.tag", "other.tag")).alias("hashtag"))
                 .groupBy("hashtag").agg(F.count(F.lit(1)).alias("triangles")))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (tag_sets.select(F.explode("tags").alias("hashtag")).distinct()
            .join(degrees.select(F.col("tag").alias("hashtag"), F.col("n").alias("neighbours")), "hashtag", "left")
            .join(triangles, "hashtag", "left").fillna(0, ["neighbours", "triangles"])
            .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs)))


def core_numbers(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Core number of every node: the largest k for which it is in a group whose members have k neighbours in it.

    ``edges`` has columns ``a`` and ``b``, names of nodes of one type; repeated edges and loops don't matter.
    Returns ``node, core``.

    Starting from its number of neighbours, each node takes the largest k such that k neighbours hold k
    or more, until nothing changes; the result is the same as peeling off the nodes with the fewest
    neighbours one by one.  Neighbours are counted by value, so a node with very many is a few rows.
    Nodes are numbered first and links are kept in order, because every round moves all links.
    """
    links = edges.where("a <> b")
    names = checkpointed(dense_ids(links.select(F.explode(F.array("a", "b")).alias("name")), "node"))
    numbered = links.join(names.toDF("a", "i"), "a").join(names.toDF("b", "j"), "b")
    both = checkpointed(numbered.select(F.explode(F.array(F.struct(F.col("i").alias("node"), F.col("j").alias("other")),
                                                          F.struct(F.col("j").alias("node"), F.col("i").alias("other")))).alias("e"))
                        .select("e.*").distinct().repartition("other").sortWithinPartitions("other", "node"))
    cores = checkpointed(both.groupBy("node").agg(F.count(F.lit(1)).alias("core")))
    falling = Window.partitionBy("node").orderBy(F.desc("core"))
    for _ in range(max_rounds):
        held = (both.join(cores.withColumnRenamed("node", "other"), "other").groupBy("node", "core").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("at_least", F.sum("n").over(falling))
                .groupBy("node").agg(F.max(F.least("core", "at_least")).alias("new")))
        updated = checkpointed(cores.join(held, "node").select("node", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("fell")))
        cores = updated.select("node", "core")
        if updated.where("fell").isEmpty():
            return cores.join(names, "node").select(F.col("name").alias("node"), "core")
    raise RuntimeError(f"core numbers did not settle in {max_rounds} rounds")


def audience_cores(user_sets: DataFrame) -> DataFrame:
    """Core numbers of tags and users linked by use: high ones are circles in which many use the same tags.

    Returns ``kind`` ('tag' or 'user'), ``name`` (the tag, or the user id) and ``core``.
    """
    node = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))
    edges = user_sets.select("user_id", F.explode(F.array_compact("hashtags")).alias("tag")).select(
        node("tag", F.col("tag")).alias("a"), node("user", F.col("user_id")).alias("b"))
    return core_numbers(edges).select("node.*", "core")
