"""Hashtags used together inside single tweets: pairs, triplets and a centrality ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.triplets import combinations2, combinations3
from tagloom.session import checkpointed


def _tweet_tag_sets(tweets: DataFrame) -> DataFrame:
    return tweets.select("id", "user_id", "is_retweet", F.array_sort(F.array_distinct("hashtags")).alias("tags"))


def tweet_pairs(tweets: DataFrame) -> DataFrame:
    """Tag pairs occurring together in a tweet, with tweets, distinct authors and retweets."""
    rows = combinations2(_tweet_tag_sets(tweets), ["id", "user_id", "is_retweet"], "tags")
    return rows.groupBy("tag1", "tag2").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("user_id").alias("authors"),
        F.count_if("is_retweet").alias("retweets"))


def tweet_triplets(tweets: DataFrame) -> DataFrame:
    """Tag triplets used together within one tweet, with tweets and distinct authors; uncapped."""
    rows = combinations3(_tweet_tag_sets(tweets), ["id", "user_id"], "tags")
    return rows.groupBy("tag1", "tag2", "tag3").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("user_id").alias("authors"))


def _chebyshev_steps(damping: float):
    """Step sizes of Chebyshev iteration for a matrix with eigenvalues in [1 - damping, 1 + damping].

    Yields (beta, alpha): the new direction is residual + beta * direction, and the solution
    moves by alpha * direction.
    """
    centre, half_width = 1.0, damping
    alpha = 1.0 / centre
    yield 0.0, alpha
    beta = 0.5 * (half_width * alpha) ** 2
    alpha = 1.0 / (centre - beta / alpha)
    yield beta, alpha
    while True:
        beta = (half_width * alpha / 2) ** 2
        alpha = 1.0 / (centre - beta / alpha)
        yield beta, alpha


def cooccurrence_rank(spark: SparkSession, tweets: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-8, max_iterations: int = 1000,
                      check_every: int = 10, checkpoint_every: int = 20) -> DataFrame:
    """Stationary scores of a random walk on the weighted tag co-occurrence graph (PageRank).

    Nodes are all distinct tags; w(a, b) counts tweets holding both.  A walker follows an
    edge with probability ``damping`` in proportion to its weight, otherwise jumps to a
    uniformly chosen node; nodes without edges spread their score uniformly.  Scores sum to 1.

    The scores are r = c * x with x the solution of (I - damping * P')x = 1 (P the
    row-normalised weights) and c = 1 / sum(x): the jump and the mass of nodes without edges
    are the same for every node, so they fold into the normalisation.  The weights are
    symmetric, so the matrix has real eigenvalues in [1 - damping, 1 + damping] and Chebyshev
    iteration solves it about three times faster than the plain power iteration.

    Every node carries (x, residual, direction).  An iteration joins the edge table (plus one
    self row per node carrying its own values) once with the nodes and sums per node: one
    shuffle, no other reference to the previous state.  Every ``check_every`` iterations run
    as one job that measures the largest residual relative to x; the state stays in executor
    memory and is checkpointed to the shared checkpoint folder every ``checkpoint_every``
    iterations, so a lost executor recomputes at most that many steps.  Iteration stops when
    the residual is below ``tolerance * (1 - damping)`` times x everywhere.  Not converging
    within ``max_iterations`` raises.
    """
    sets = _tweet_tag_sets(tweets)
    nodes = sets.select(F.explode("tags").alias("tag")).distinct()
    pairs = combinations2(sets, ["id"], "tags").groupBy("tag1", "tag2").agg(F.count(F.lit(1)).alias("w"))
    both = (pairs.select(F.col("tag1").alias("src"), F.col("tag2").alias("dst"), "w")
            .unionByName(pairs.select(F.col("tag2").alias("src"), F.col("tag1").alias("dst"), "w")))
    out_weight = checkpointed(both.groupBy("src").agg(F.sum("w").alias("out_w")))
    # Edge rows carry damping * w / W(src); one self row per node (null weight) carries the
    # node's own values into the per-node sum.
    steps = checkpointed(both.join(out_weight, "src")
                         .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
                         .unionByName(nodes.select(F.col("tag").alias("src"), F.col("tag").alias("dst"),
                                                   F.lit(None).cast("double").alias("p"))))
    # Start from x = 0: the residual is the right-hand side, 1 everywhere.
    state = checkpointed(nodes.select("tag", F.lit(0.0).alias("x"), F.lit(1.0).alias("r"),
                                      F.lit(0.0).alias("d")))
    previous = None
    schedule = _chebyshev_steps(damping)
    for iteration in range(1, max_iterations + 1):
        beta, alpha = next(schedule)
        own = F.col("p").isNull()
        direction = F.col("r") + F.lit(beta) * F.col("d")
        moved = (steps.join(state.withColumnRenamed("tag", "src"), "src")
                 .select(F.col("dst").alias("tag"),
                         F.when(own, F.lit(0.0)).otherwise(direction * F.col("p")).alias("flow"),
                         F.when(own, F.col("x")).otherwise(F.lit(0.0)).alias("x"),
                         F.when(own, F.col("r")).otherwise(F.lit(0.0)).alias("r"),
                         F.when(own, direction).otherwise(F.lit(0.0)).alias("d"))
                 .groupBy("tag")
                 .agg(F.sum("flow").alias("flow"), F.sum("x").alias("x"), F.sum("r").alias("r"),
                      F.sum("d").alias("d")))
        # x += alpha * d; r -= alpha * (I - damping P') d, where damping P' d is the summed flow.
        state = moved.select("tag", (F.col("x") + F.lit(alpha) * F.col("d")).alias("x"),
                             (F.col("r") - F.lit(alpha) * (F.col("d") - F.col("flow"))).alias("r"), "d")
        if iteration % check_every:
            continue
        state = checkpointed(state) if iteration % checkpoint_every == 0 else state.persist()
        residual = state.agg(F.max(F.abs(F.col("r")) / F.col("x"))).first()[0]
        if previous is not None:
            previous.unpersist()
        previous = state
        if residual is None or residual <= tolerance * (1 - damping):
            total = state.agg(F.sum("x")).scalar()
            return state.select(F.col("tag").alias("hashtag"), (F.col("x") / total).alias("score"))
    raise RuntimeError(f"co-occurrence ranking did not converge in {max_iterations} iterations")
