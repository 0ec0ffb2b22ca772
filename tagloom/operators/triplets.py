"""Popular-hashtag triplets: which groups of users share the same three popular tags.

The triplet job inverts saved user sets into tag-user edges, keeps the edges of tags with more
than ``threshold`` users, regroups them per user and enumerates every 3-combination of a
user's popular tags.  Rare tags are removed before the cubic expansion (the first pass of
Apriori).  The popular-tag filter is an aggregate plus a semi-join, never a window: a tag
held by half of all users would otherwise send all of its edges to one task.  The popular tags
are checkpointed before the join: only then does adaptive execution know their size, so that it
broadcasts them when they are few and splits the partition of a hot tag otherwise.

Enumeration chains three generators instead of building all combinations in one array.
After the first generator the rows (user, first tag, remaining tags) are redistributed by
(user, first tag), so one user with a thousand popular tags is spread over many tasks
instead of producing 166 million rows in one.

Where triplets are counted or their users listed, the rows are redistributed by the first tag alone.
All users of a triplet then meet in one task before the triplet is spelled out, so the cubic
number of (triplet, user) rows is never shuffled.  Each user's tags are ordered from the rarest to the
most used for this: a tag held by half of all users is the first one of few triplets, and no task gets
much more than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import fold, user_label
from tagloom.operators.hashtags import ranked
from tagloom.session import checkpointed

USER = ["user_id", "user_name"]
TRIPLET = ["tag1", "tag2", "tag3"]
DEFAULT_THRESHOLD = 100


def hashtag_user_edges(user_sets: DataFrame) -> DataFrame:
    """One row per distinct (hashtag, user_id, user_name) with the tag in the user's list."""
    return user_sets.select(F.explode("hashtags").alias("hashtag"), *USER).distinct()


def hashtag_user_reach(user_sets: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per tag: distinct users (id, name pairs), distinct ids, and whether it is popular."""
    edges = hashtag_user_edges(user_sets)
    return (edges.groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("users"), F.count_distinct("user_id").alias("ids"))
            .withColumn("popular", F.col("users") > threshold))


def popular_edges(edges: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Edges of the tags listed by strictly more than ``threshold`` distinct users."""
    popular = (edges.groupBy("hashtag").agg(F.count(F.lit(1)).alias("users"))
               .where(F.col("users") > threshold).select("hashtag"))
    return edges.join(checkpointed(popular), "hashtag", "left_semi")


def regroup_by_user(edges: DataFrame) -> DataFrame:
    """Popular edges regrouped into one list per user, in UTF-8 byte order."""
    return edges.groupBy(*USER).agg(F.array_sort(F.collect_list("hashtag")).alias("hashtags"))


def popular_hashtags_by_user(user_sets: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each user's distinct popular tags, sorted; users without a popular tag are absent."""
    return regroup_by_user(popular_edges(hashtag_user_edges(user_sets), threshold))


def _tail(arr: str, pos: str) -> F.Column:
    """Elements of ``arr`` after 0-based position ``pos`` (empty when none)."""
    return F.slice(arr, F.col(pos) + 2, F.greatest(F.size(arr) - F.col(pos) - 1, F.lit(0)))


def combinations3(df: DataFrame, keys: list[str], tags: str = "hashtags", tasks: int | None = None) -> DataFrame:
    """Every 3-combination of each row's sorted distinct ``tags``: C(p, 3) rows per row, uncapped.

    Output columns: tag1, tag2, tag3 and ``keys``.  With the list sorted and distinct,
    tag1 < tag2 < tag3 follows from the positions.  Rows (keys, first tag, remaining tags)
    are redistributed by (keys, first tag) before the last two generators, which spreads a
    row with very many tags over many tasks.  With ``tasks`` they are redistributed by the first tag
    over that many tasks, so that grouping the result by tag1 and further columns moves no row.
    """
    first = (df.where(F.size(tags) >= 3)
             .select(*keys, tags, F.posexplode(tags).alias("i", "tag1"))
             .where(F.col("i") <= F.size(tags) - 3)
             .select(*keys, "tag1", _tail(tags, "i").alias("rest")))
    first = first.repartition(tasks, "tag1") if tasks else first.repartition(*keys, "tag1")
    second = (first.select(*keys, "tag1", "rest", F.posexplode("rest").alias("j", "tag2"))
              .where(F.col("j") <= F.size("rest") - 2))
    return second.select("tag1", "tag2", F.explode(_tail("rest", "j")).alias("tag3"), *keys)


def combinations2(df: DataFrame, keys: list[str], tags: str = "hashtags") -> DataFrame:
    """Every 2-combination of each row's sorted distinct ``tags``: tag1, tag2 and ``keys``."""
    first = (df.where(F.size(tags) >= 2)
             .select(*keys, tags, F.posexplode(tags).alias("i", "tag1"))
             .where(F.col("i") <= F.size(tags) - 2))
    return first.select("tag1", F.explode(_tail(tags, "i")).alias("tag2"), *keys)


def hashtag_triplets(user_tags: DataFrame) -> DataFrame:
    """Every 3-combination of each user's sorted distinct tags, one row per (triplet, user)."""
    return combinations3(user_tags, USER)


def user_hashtag_triplets(user_sets: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per (triplet, user) over each user's popular tags."""
    return hashtag_triplets(popular_hashtags_by_user(user_sets, threshold))


def rarest_first(user_tags: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's distinct ``hashtags`` ordered from the tag that the fewest rows hold to the one most do.

    ``keys`` tell the rows apart.  Ties go by the tag, so any two tags have the same order in all rows.
    """
    user_tags = checkpointed(user_tags.select(*keys, "hashtags"))
    uses = checkpointed(user_tags.select(F.explode("hashtags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    return (user_tags.select(*keys, F.explode("hashtags").alias("tag")).join(uses, "tag")
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("n", "tag"))).alias("ordered"))
            .select(*keys, F.col("ordered.tag").alias("hashtags")))


def tasks_for(combinations: int | None) -> int:
    """Number of tasks over which to spread so many combinations of tags, or suggestions: about a million each."""
    return (combinations or 0) // 1_000_000 + 1


def _gathered_triplets(user_tags: DataFrame, keys: list[str], *columns: F.Column) -> DataFrame:
    """Rows (triplet, ``keys``, ``columns``) that can be grouped by triplet where they are.

    The tags of a triplet are ordered from the rarest to the most used; :func:`_spelled` puts them
    into byte order once the rows are grouped.
    """
    users = checkpointed(rarest_first(user_tags, keys).select("*", *columns))
    tasks = tasks_for(users.agg(F.sum(_choose(F.size("hashtags"), 3))).first()[0])
    return combinations3(users, [c for c in users.columns if c != "hashtags"], tasks=tasks)


def _spelled(triplets: DataFrame) -> DataFrame:
    """``triplets`` with tag1 < tag2 < tag3 in byte order."""
    ordered = F.array_sort(F.array(*TRIPLET))
    others = [c for c in triplets.columns if c not in TRIPLET]
    return triplets.select(*[ordered[i].alias(tag) for i, tag in enumerate(TRIPLET)], *others)


def popular_triplet_groups(user_tags: DataFrame) -> DataFrame:
    """Users of every triplet of each user's sorted popular tags, de-duplicated on folded label.

    Of users whose labels fold equal, the one with the byte-smallest label is kept; lists are
    ordered by folded label.
    """
    # Equal labels have the same id and differ in the name alone, so the names order them.
    rows = _gathered_triplets(user_tags, USER, fold(user_label("user_name", "user_id")).alias("label_key"))
    lists = rows.groupBy(*TRIPLET).agg(F.array_sort(F.collect_list(F.struct("label_key", *USER))).alias("members"))
    first_of_label = F.filter("members", lambda m, i: (i == 0) | ~m["label_key"].eqNullSafe(F.get("members", i - 1)["label_key"]))
    return _spelled(lists.select(*TRIPLET, _users(first_of_label)))


def popular_triplet_counts(user_tags: DataFrame) -> DataFrame:
    """Users per triplet of each user's sorted popular tags, once per folded label, without lists."""
    return _spelled(_triplet_counts(user_tags, []))


def _triplet_counts(user_tags: DataFrame, by: list[str]) -> DataFrame:
    """Users ``n`` per triplet, not yet spelled, and value of the columns ``by``.

    Rows of users with a unique folded label are simply counted; only the few users sharing one are
    told apart by it.
    """
    label_key = fold(user_label("user_name", "user_id"))
    # Groups of one folded label are tiny (usually one user), so the window stays small.
    shared = F.count(F.lit(1)).over(Window.partitionBy(*by, label_key)) > 1
    rows = _gathered_triplets(user_tags, [*USER, *by], shared.alias("shared"), F.when(shared, label_key).alias("label_key"))
    labels = rows.groupBy(*TRIPLET, *by, "shared", "label_key").agg(F.count(F.lit(1)).alias("n"))
    users = F.when(~F.col("shared"), F.col("n")).when(F.col("label_key").isNull(), 0).otherwise(1)
    return labels.groupBy(*TRIPLET, *by).agg(F.sum(users).cast("bigint").alias("n"))


def _users(members: F.Column) -> F.Column:
    return F.transform(members, lambda m: F.struct(m["user_id"].alias("user_id"), m["user_name"].alias("user_name"))).alias("users")


def _gather(members: DataFrame) -> DataFrame:
    """One ordered user list per triplet from (triplet, label_key, user_id, user_name) rows."""
    return (members.groupBy(*TRIPLET)
            .agg(F.array_sort(F.collect_list(F.struct("label_key", "user_id", "user_name"))).alias("members"))
            .select(*TRIPLET, _users(F.col("members"))))


def _with_folded_label(triplet_rows: DataFrame) -> DataFrame:
    label = user_label("user_name", "user_id")
    return triplet_rows.withColumn("label", label).withColumn("label_key", fold("label"))


def users_by_triplet(triplet_rows: DataFrame) -> DataFrame:
    """Each triplet's users from (triplet, user) rows, de-duplicated on the folded label.

    Of users whose labels fold equal, the one with the byte-smallest label is kept; lists are
    ordered by folded label.
    """
    members = (_with_folded_label(triplet_rows)
               .groupBy(*TRIPLET, "label_key")
               .agg(F.min(F.struct("label", "user_id", "user_name")).alias("m"))
               .select(*TRIPLET, "label_key", F.col("m.user_id").alias("user_id"),
                       F.col("m.user_name").alias("user_name")))
    return _gather(members)


def triplet_user_counts(triplet_rows: DataFrame) -> DataFrame:
    """Users per triplet from (triplet, user) rows, counted once per folded label."""
    return (_with_folded_label(triplet_rows)
            .groupBy(*TRIPLET).agg(F.count_distinct("label_key").alias("n")))


def top_triplets(counts: DataFrame, k: int = 10) -> DataFrame:
    """The K triplets with most users: n descending, then tag1, tag2, tag3 in byte order."""
    order = [F.col("n").desc(), F.col("tag1").asc(), F.col("tag2").asc(), F.col("tag3").asc()]
    return ranked(counts, k, order, [*TRIPLET, "n"])


def group_sizes(triplet_groups: DataFrame) -> DataFrame:
    """Users per saved triplet row, counting once users whose labels fold equal."""
    members = triplet_groups.select(
        *TRIPLET, F.transform("users", lambda u: fold(user_label(u["user_name"], u["user_id"]))).alias("keys"))
    return members.select(*TRIPLET, F.size(F.array_distinct("keys")).cast("bigint").alias("n"))


def _choose(p: F.Column, r: int) -> F.Column:
    """Binomial coefficient C(p, r) for small r, as bigint."""
    p = p.cast("bigint")
    if r == 2:
        return F.when(p >= 2, p * (p - 1) / 2).otherwise(0).cast("bigint")
    return F.when(p >= 3, p * (p - 1) * (p - 2) / 6).otherwise(0).cast("bigint")


def heavy_triplet_users(user_sets: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = 100) -> DataFrame:
    """Users whose popular-tag sets generate the most triplets, with their share of all triplets."""
    per_user = (popular_edges(hashtag_user_edges(user_sets), threshold)
                .groupBy(*USER).agg(F.count(F.lit(1)).cast("int").alias("popular"))
                .where(F.col("popular") >= 3)
                .withColumn("triplets", _choose(F.col("popular"), 3)))
    list_sizes = user_sets.groupBy(*USER).agg(F.max(F.size("hashtags")).cast("int").alias("tags"))
    total = per_user.agg(F.sum("triplets")).scalar()
    top = ranked(per_user, k, [F.col("triplets").desc(), F.col("user_id").asc(), F.col("user_name").asc()],
                 [*USER, "popular", "triplets"])
    return (top.join(list_sizes, USER, "left")
            .select(*USER, "tags", "popular", "triplets", (F.col("triplets") / total).alias("share")))


SWEEP_THRESHOLDS = [10, 50, 100, 200, 500, 1000, 5000]


def threshold_sweep(user_sets: DataFrame, thresholds: list[int] | None = None) -> DataFrame:
    """For each threshold: popular tags, users with >= 3 of them, triplet rows, largest p.

    One pass over the edges serves every threshold: each edge carries its tag's user count
    and every user counts, per threshold, the tags above it.
    """
    thresholds = SWEEP_THRESHOLDS if thresholds is None else thresholds
    edges = hashtag_user_edges(user_sets)
    reach = checkpointed(edges.groupBy("hashtag").agg(F.count(F.lit(1)).alias("users")))
    per_user = (edges.join(reach, "hashtag")
                .groupBy(*USER)
                .agg(*[F.count_if(F.col("users") > t).alias(f"p{i}") for i, t in enumerate(thresholds)]))
    user_stats = per_user.agg(*[
        e for i in range(len(thresholds)) for e in (
            F.count_if(F.col(f"p{i}") >= 3).alias(f"u{i}"),
            F.sum(_choose(F.col(f"p{i}"), 3)).alias(f"r{i}"),
            F.max(F.col(f"p{i}")).alias(f"m{i}"),
        )
    ])
    tag_stats = reach.agg(*[F.count_if(F.col("users") > t).alias(f"t{i}") for i, t in enumerate(thresholds)])
    rows = [
        F.struct(F.lit(t).alias("threshold"),
                 tag_stats.select(F.col(f"t{i}")).scalar().alias("popular_tags"),
                 F.col(f"u{i}").alias("users_3"),
                 F.col(f"r{i}").alias("triplet_rows"),
                 F.col(f"m{i}").alias("max_p"))
        for i, t in enumerate(thresholds)
    ]
    return (user_stats.select(F.inline(F.array(*rows)))
            .select(F.col("threshold").cast("int"),
                    F.col("popular_tags").cast("bigint"),
                    F.coalesce(F.col("users_3"), F.lit(0)).cast("bigint").alias("users_3"),
                    F.coalesce(F.col("triplet_rows"), F.lit(0)).cast("bigint").alias("triplet_rows"),
                    F.coalesce(F.col("max_p"), F.lit(0)).cast("int").alias("max_p")))


def hashtag_pairs(user_tags: DataFrame) -> DataFrame:
    """Every 2-combination of each user's sorted distinct tags: one row per (pair, user)."""
    return combinations2(user_tags, USER)


def pair_user_counts(user_sets: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct users sharing each pair of popular tags."""
    return (hashtag_pairs(popular_hashtags_by_user(user_sets, threshold))
            .groupBy("tag1", "tag2").agg(F.count(F.lit(1)).alias("n")))


#: Tags whose triplets are counted first, to learn how much the K that gained most have gained at least.
FIRST_TAGS = 30


def rising_triplets(before: DataFrame, after: DataFrame, k: int = 10, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The K triplets of popular tags that gained the most users between two states of the user sets.

    A tag is popular when more than ``threshold`` users list it ``after``.  Returns ``rank``, the triplet,
    ``users_before``, ``users`` and ``gained`` (1 at least).

    Whoever is new to a triplet has a new tag and holds all three, so a triplet gains no more users than hold
    any of its tags and have a new one.  The triplets of the tags with most such users are counted first.
    Tags with fewer such users than the K-th of these triplets gained can't be in the result, and are
    left out before the sets are expanded: an account with thousands of tags makes few triplets.
    """
    edges = checkpointed(popular_edges(hashtag_user_edges(after), threshold))
    earlier = checkpointed(hashtag_user_edges(before).join(edges.select("hashtag").distinct(), "hashtag", "left_semi"))
    held = edges.withColumn("merged", F.lit(True)).unionByName(earlier.withColumn("merged", F.lit(False)))
    with_new_tag = (held.groupBy("hashtag", *USER).agg(F.max("merged").alias("kept"), F.min("merged").alias("new"))
                    .groupBy(*USER).agg(F.collect_list(F.when(F.col("kept"), F.col("hashtag"))).alias("tags"), F.max("new").alias("new"))
                    .where("new"))
    gainers = checkpointed(with_new_tag.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
    first = _gains(held, gainers.orderBy(F.desc("n"), "hashtag").limit(FIRST_TAGS)).orderBy(F.desc("gained")).limit(k)
    found, least = first.agg(F.count(F.lit(1)), F.min("gained")).first()
    gains = _gains(held, gainers.where(F.col("n") >= (least if found and found == k else 1)))
    return ranked(_spelled(gains), k, [F.desc("gained"), F.desc("users"), *[F.asc(t) for t in TRIPLET]], [*TRIPLET, "users_before", "users", "gained"])


def _gains(held: DataFrame, tags: DataFrame) -> DataFrame:
    """Triplets of ``tags``, not yet spelled, that more users hold where ``merged`` than where not."""
    states = (held.join(checkpointed(tags.select("hashtag")), "hashtag", "left_semi")
              .groupBy(*USER, "merged").agg(F.array_sort(F.collect_list("hashtag")).alias("hashtags")))
    return (_triplet_counts(states, ["merged"]).groupBy(*TRIPLET)
            .agg(F.sum(F.when(~F.col("merged"), F.col("n")).otherwise(0)).alias("users_before"),
                 F.sum(F.when(F.col("merged"), F.col("n")).otherwise(0)).alias("users"))
            .withColumn("gained", F.col("users") - F.col("users_before")).where("gained > 0"))
