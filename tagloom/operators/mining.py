"""Frequent hashtag sets, association rules and similar users over saved user sets.

A user is the pair (user_id, user_name) holding the distinct tag strings of their list.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.learning import dense_ids
from tagloom.operators.triplets import USER, _choose, _tail, combinations2, tasks_for
from tagloom.session import checkpointed


def user_tag_sets(user_sets: DataFrame) -> DataFrame:
    """One row per user with the sorted distinct tags of the user's list."""
    return (user_sets.select(*USER, F.explode("hashtags").alias("tag")).distinct()
            .groupBy(*USER).agg(F.array_sort(F.collect_list("tag")).alias("tags")))


def frequent_itemsets(user_sets: DataFrame, min_support: int = 101, max_size: int = 3) -> DataFrame:
    """Every tag set of at most ``max_size`` tags held by at least ``min_support`` users.

    Level-wise (Apriori): level k only extends frequent (k-1)-sets, by tags that are frequent with them.
    Each user's tags are ordered from the rarest to the most used, and every k-set is counted once per
    user holding it, in the one task to which its first tags are sent with all tags that may follow.
    So what is shuffled are short lists, not the sets of every user, and a very common tag, which
    comes last, makes no large task.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    sets = checkpointed(user_tag_sets(user_sets))
    singles = checkpointed(sets.select(F.explode("tags").alias("tag"))
                           .groupBy("tag").agg(F.count(F.lit(1)).alias("support"))
                           .where(F.col("support") >= min_support))
    frequent = checkpointed(sets.select(*USER, F.explode("tags").alias("tag")).join(singles, "tag")
                            .groupBy(*USER).agg(F.array_sort(F.collect_list(F.struct("support", "tag"))).alias("t"))
                            .select(F.col("t.tag").alias("tags")))
    tasks = tasks_for(frequent.agg(F.sum(_choose(F.size("tags"), 3))).first()[0])
    levels = [singles.select(F.array("tag").alias("items"), "support")]
    # Partial sets of each user: the items so far and the frequent tags after the last item.
    partial = _extended(frequent.select(F.array().cast("array<string>").alias("items"), F.col("tags").alias("rest")))
    for size in range(2, max_size + 1):
        if size > 2:
            followers = checkpointed(levels[-1].groupBy(F.slice("items", 1, size - 2).alias("items"))
                                     .agg(F.collect_list(F.element_at("items", -1)).alias("followers")))
            partial = partial.join(followers, "items").select("items", F.array_intersect("rest", "followers").alias("rest"))
        together = partial.repartition(tasks, "items")
        if size == 2:
            added, held = ["tag1"], together.select("items", F.explode("rest").alias("tag1"))
        else:
            added, held = ["tag1", "tag2"], combinations2(together, ["items"], "rest")
            partial = _extended(partial)
        counted = held.groupBy("items", *added).agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)
        levels.append(checkpointed(counted.select(F.concat("items", F.array(*added)).alias("items"), "support")))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), "support")


def _extended(partial: DataFrame) -> DataFrame:
    """Partial sets (``items``, ``rest``) with each tag of ``rest`` added in turn, and the tags after it."""
    return (partial.select("items", "rest", F.posexplode("rest").alias("pos", "tag")).where(F.col("pos") < F.size("rest") - 1)
            .select(F.concat("items", F.array("tag")).alias("items"), _tail("rest", "pos").alias("rest")))


def association_rules(itemsets: DataFrame, users: int, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> y from frequent sets S of 2 or more tags, y in S and X = S without y.

    confidence = support(S) / support(X); lift = confidence / (support({y}) / users).
    """
    bigger = itemsets.where(F.col("size") >= 2).select("items", "support")
    rules = bigger.select("items", "support", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("support_x"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("support_y"))
    confidence = F.col("support") / F.col("support_x")
    return (rules.join(antecedents, "antecedent").join(singles, "consequent")
            .select("antecedent", "consequent", "support", confidence.alias("confidence"),
                    (confidence / (F.col("support_y") / F.lit(users))).alias("lift"))
            .where(F.col("confidence") >= min_confidence))


#: Most combinations of tags with which one user looks for others, unless single tags are compared.
MOST_COMBINATIONS = 500


def _overlap_needed(size_a: int, size_b: int, min_jaccard: float, min_shared: int) -> int:
    """The fewest tags that sets of these sizes must share."""
    return max(min_shared, 1, math.ceil(min_jaccard / (1 + min_jaccard) * (size_a + size_b) - 1e-9))


def _meeting_sizes(widest: int, min_jaccard: float, min_shared: int) -> list[tuple[int, int, int]]:
    """Ranges of set sizes (from, to) and how many shared tags bring such a set together with a larger one.

    Many tags at once are rarely shared by chance, but have more combinations.
    """
    ranges = []
    for size in range(max(min_shared, 1), widest + 1):
        partner = min(widest, math.floor(size / min_jaccard + 1e-9))
        spare = partner - _overlap_needed(size, partner, min_jaccard, min_shared)
        together = max((k for k in range(1, min(4, _overlap_needed(size, size, min_jaccard, min_shared)) + 1)
                        if math.comb(spare + k, k) <= MOST_COMBINATIONS), default=1)
        if ranges and ranges[-1][2] == together:
            ranges[-1] = (ranges[-1][0], size, together)
        else:
            ranges.append((size, size, together))
    return ranges


def _meeting_points(ordered: DataFrame, needed: Column, together: int) -> DataFrame:
    """A row for each combination of ``together`` tags that can be the first ones shared with a partner.

    With ``needed`` tags shared, the first of them stand before the last ``needed - together`` tags of either set.
    """
    rows = ordered.withColumn("last", (F.col("n") - needed + together).cast("int")).withColumn("p0", F.lit(0))
    for k in range(1, together + 1):
        rows = rows.select("*", F.explode(F.sequence(F.col(f"p{k - 1}") + 1, F.col("last") - (together - k))).alias(f"p{k}"))
    tags = F.array(*[F.element_at("tags", F.col(f"p{k}")) for k in range(1, together + 1)])
    return rows.select(F.xxhash64(tags).alias("point"), F.lit(together).alias("together"), *ordered.columns)


def similar_users(user_sets: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3) -> DataFrame:
    """Pairs of users whose tag sets have Jaccard similarity and overlap above thresholds.

    Exact all-pairs similarity with prefix filtering: tags are ordered from rarest to most
    common, and of two users who must share ``a`` tags, the first ones they share stand before the last
    tags of either order.  Users meet where they have the same one to four tags there: several at once for
    sets of usual size, so that hardly any two meet in common tags alone.  Each row carries its
    user's whole set, and a pair is checked in the one place of its first shared tags.  So no
    candidate pairs are written or shuffled; what is shuffled grows with the users.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be in (0, 1]")
    sets = user_tag_sets(user_sets).withColumn("n", F.size("tags"))
    sets = checkpointed(sets.where(F.col("n") >= max(min_shared, 1)))
    frequency = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("f"))
    numbered = checkpointed(dense_ids(frequency, "id"))
    ordered = checkpointed(sets.select(*USER, "n", F.explode("tags").alias("tag")).join(numbered, "tag")
                           .groupBy(*USER, "n").agg(F.array_sort(F.collect_list(F.struct("f", "id"))).alias("order"))
                           .select(F.struct(*USER).alias("user"), "n", F.col("order.id").alias("tags")))
    widest = ordered.agg(F.max("n")).first()[0] or max(min_shared, 1)
    ratio = F.lit(min_jaccard / (1 + min_jaccard))
    needed = lambda partner: F.greatest(F.lit(max(min_shared, 1)), F.ceil(ratio * (F.col("n") + partner) - 1e-9))
    smaller, larger = [], []
    for low, high, together in _meeting_sizes(widest, min_jaccard, min_shared):
        smaller.append(_meeting_points(ordered.where(F.col("n").between(low, high)), needed(F.col("n")), together))
        smallest = F.greatest(F.lit(low), F.ceil(F.lit(min_jaccard) * F.col("n") - 1e-9))
        larger.append(_meeting_points(ordered.where((F.col("n") >= low) & (smallest <= high)), needed(smallest), together))
    a = reduce(DataFrame.unionByName, smaller).toDF("point", "together", "user_a", "n_a", "tags_a")
    b = reduce(DataFrame.unionByName, larger).drop("together").toDF("point", "user_b", "n_b", "tags_b")
    in_order = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("user_a") < F.col("user_b")))
    sizes_fit = F.col("n_a") >= F.lit(min_jaccard) * F.col("n_b") - 1e-9
    pairs = (a.join(b, "point").where(in_order & sizes_fit)
             .withColumn("common", F.array_intersect("tags_a", "tags_b")))
    shared = F.size("common")
    jaccard = shared / (F.col("n_a") + F.col("n_b") - shared)
    first, second = F.least("user_a", "user_b"), F.greatest("user_a", "user_b")
    return (pairs.where((shared >= min_shared) & (jaccard >= min_jaccard)
                        & (F.xxhash64(F.slice("common", 1, F.col("together"))) == F.col("point")))
            .select(first["user_id"].alias("user_id_a"), first["user_name"].alias("user_name_a"),
                    second["user_id"].alias("user_id_b"), second["user_name"].alias("user_name_b"),
                    shared.cast("int").alias("shared"), jaccard.alias("jaccard")))
