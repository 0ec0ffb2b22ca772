"""How accounts post: coordinated pairs, and sessions of steady posting.

An account is a user id, whatever its name.  A tweet counts once, with the author and tags of its
latest version and the time at which any version of it was first captured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.triplets import tasks_for
from tagloom.operators.versions import first_captures
from tagloom.session import checkpointed


def coordinated_accounts(tweets: DataFrame, window_ms: int = 300_000, min_tweets: int = 2) -> DataFrame:
    """Pairs of accounts that repeatedly post the same tag within ``window_ms`` of each other.

    ``tweets`` holds every captured version.  Returns ``user_id_a, user_id_b`` (the smaller id first),
    how many tweets of each match one of the other, at least ``min_tweets``, and the number of
    ``tags`` matching tweets share.

    Time is cut into buckets a little longer than the window.  Two tweets of one bucket always match, and for the
    bucket before or after it is enough to know an account's last or first use of the tag there.  So a
    tweet meets every account once per tag and neighbouring bucket instead of all its tweets, and a
    common tag is spread over its buckets.

    Matches can grow with the square of the tweets, so their number is estimated first and sets the number of
    tasks.  They are shuffled once, to where their pair is counted, and accounts with too few tweets make none.
    """
    if window_ms < 0:
        raise ValueError("window_ms must not be negative")
    width = window_ms + 1
    tagged = checkpointed(first_captures(tweets).select(
        "id", "user_id", "first_ms", F.array_distinct(F.array_compact("hashtags")).alias("tags")).where(F.size("tags") > 0))
    often = tagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_tweets)
    posts = checkpointed(tagged.join(often, "user_id", "left_semi").select(
        "id", "user_id", "first_ms", F.explode("tags").alias("tag"), F.floor(F.col("first_ms") / width).alias("bucket")))
    # A bucket and its two neighbours: no more matches than three times the squares of the buckets.
    uses = posts.groupBy("tag", "bucket").agg(F.count(F.lit(1)).alias("n"))
    tasks = tasks_for(uses.agg(F.sum(3 * F.col("n") * F.col("n"))).first()[0])
    active = (posts.groupBy("tag", "bucket", F.col("user_id").alias("other"))
              .agg(F.min("first_ms").alias("first_use"), F.max("first_ms").alias("last_use"))
              .select("tag", "other", "first_use", "last_use", F.col("bucket").alias("used_in"),
                      F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket")))
    near = (F.when(F.col("used_in") < F.col("bucket"), F.col("first_ms") - F.col("last_use") <= window_ms)
            .when(F.col("used_in") > F.col("bucket"), F.col("first_use") - F.col("first_ms") <= window_ms)
            .otherwise(True))
    places = [tasks, "tag", "bucket"]
    matches = (posts.repartition(*places).join(active.repartition(*places), ["tag", "bucket"])
               .where((F.col("user_id") != F.col("other")) & near)
               .select(F.least("user_id", "other").alias("user_id_a"), F.greatest("user_id", "other").alias("user_id_b"),
                       (F.col("user_id") < F.col("other")).alias("of_a"), "id", "tag"))
    # Each match gives its tweet and its tag to the pair; what the pair has already is dropped.
    given = F.inline(F.array(F.struct("of_a", "id", F.lit(None).cast("string").alias("tag")),
                             F.struct(F.lit(None).cast("boolean").alias("of_a"), F.lit(None).cast("bigint").alias("id"), "tag")))
    return (matches.repartition(tasks, "user_id_a", "user_id_b").select("user_id_a", "user_id_b", given).distinct()
            .groupBy("user_id_a", "user_id_b")
            .agg(F.count(F.when(F.col("of_a"), F.col("id"))).alias("tweets_a"),
                 F.count(F.when(~F.col("of_a"), F.col("id"))).alias("tweets_b"), F.count("tag").alias("tags"))
            .where((F.col("tweets_a") >= min_tweets) & (F.col("tweets_b") >= min_tweets)))


def posting_sessions(tweets: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Every account's sessions: runs of tweets with less than ``gap_ms`` between neighbours.

    ``tweets`` holds every captured version.  Returns ``user_id, start_ms, end_ms, tweets, tags``.

    Tweets of one stretch of ``gap_ms`` are always in the same session.  They are combined first, so
    that an automated account is one row per stretch when its sessions are put together.
    """
    if gap_ms < 1:
        raise ValueError("gap_ms must be positive")
    posts = checkpointed(first_captures(tweets).select(
        "user_id", "first_ms", "hashtags", F.floor(F.col("first_ms") / gap_ms).alias("stretch")))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    stretches = (posts.groupBy("user_id", "stretch")
                 .agg(F.min("first_ms").alias("start_ms"), F.max("first_ms").alias("end_ms"), F.count(F.lit(1)).alias("tweets"))
                 .withColumn("pause", F.col("start_ms") - F.lag("end_ms").over(in_order)))
    starts = F.when(F.col("pause").isNull() | (F.col("pause") >= gap_ms), F.col("start_ms"))
    placed = checkpointed(stretches.withColumn("session", F.last(starts, ignorenulls=True).over(in_order)))
    sessions = placed.groupBy("user_id", "session").agg(F.max("end_ms").alias("end_ms"), F.sum("tweets").alias("tweets"))
    used = posts.select("user_id", "stretch", F.explode(F.array_compact("hashtags")).alias("tag")).distinct()
    tags = (used.join(placed.select("user_id", "stretch", "session"), ["user_id", "stretch"])
            .groupBy("user_id", "session").agg(F.count_distinct("tag").alias("tags")))
    return (sessions.join(tags, ["user_id", "session"], "left")
            .select("user_id", F.col("session").alias("start_ms"), "end_ms", "tweets", F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags")))
