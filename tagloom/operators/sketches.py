"""Approximate answers with small, fixed memory: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.hashtags import utc_day
from tagloom.session import checkpointed


def approx_user_reach(user_sets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user ids per tag, one HyperLogLog++ sketch per tag.

    A relative standard deviation of 1% (about 12 KB of registers per tag) keeps even tags
    with a handful of users within a quarter of the exact count; coarser sketches let two of
    three users collide.  Aggregation buffers spill when a task holds too many tags.
    """
    edges = user_sets.select(F.explode("hashtags").alias("hashtag"), "user_id")
    return edges.groupBy("hashtag").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))


def approx_daily_active_users(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct posting users per UTC day of ``timestamp_ms``."""
    return (tweets.groupBy(utc_day("timestamp_ms").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")))


QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def approx_set_size_quantiles(user_sets: DataFrame, quantiles: list[float] | None = None,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of list size per row (rank error 1 / ``accuracy``); q = 1 is the exact maximum."""
    quantiles = QUANTILES if quantiles is None else quantiles
    size = F.size("hashtags")
    inner = [q for q in quantiles if q < 1.0]
    stats = user_sets.agg(
        F.percentile_approx(size, inner, accuracy).alias("values") if inner else F.lit(None).alias("values"),
        F.max(size).alias("largest"))
    rows = [F.struct(F.lit(q).cast("double").alias("q"),
                     (F.col("largest") if q >= 1.0 else F.col("values")[inner.index(q)]).cast("int").alias("tags"))
            for q in quantiles]
    return stats.select(F.inline(F.array(*rows)))


def sample_fraction(key: str, fraction: float, seed: int) -> F.Column:
    """True for about ``fraction`` of keys, decided by a seeded hash of the key alone."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    uniform = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    return uniform < fraction


def sampled_counts(tweets: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Tag counts over a hash-based sample of tweets, scaled up by 1 / ``fraction``."""
    kept = tweets.where(sample_fraction("id", fraction, seed))
    return (kept.select(F.explode("hashtags").alias("hashtag")).groupBy("hashtag")
            .agg((F.count(F.lit(1)) / F.lit(fraction)).alias("n_est")))


def _misra_gries(capacity: int):
    """Per-partition mergeable frequent-items summary of at most ``capacity`` counters.

    Each Arrow batch is counted exactly, added to the summary, and whenever more than
    ``capacity`` counters remain, the (capacity + 1)-th largest count is subtracted from all
    and non-positive counters dropped.  Counts are under-estimated by at most
    (rows seen) / (capacity + 1).  The partition's row total travels as a row with a null tag.
    """
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            counts = batch["hashtag"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"hashtag": pd.Series(list(summary.index) + [None], dtype="object"),
                            "c": pd.Series(list(summary.values) + [total], dtype="int64")})
    return summarize


def heavy_hitters(tweets: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Tags with at least ``phi`` of all occurrences, from bounded-memory summaries.

    Every partition keeps ceil(1/eps) counters (Misra-Gries); summing the partition
    summaries keeps each estimate within eps * N below the exact count, N being all
    occurrences.  Reporting estimates of at least (phi - eps) * N returns every tag at or
    above phi * N and none below (phi - eps) * N.
    """
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    capacity = math.ceil(1 / eps)
    occ = tweets.select(F.explode("hashtags").alias("hashtag"))
    summaries = occ.mapInPandas(_misra_gries(capacity), "hashtag string, c long")
    merged = checkpointed(summaries.groupBy("hashtag").agg(F.sum("c").alias("n_est")))
    total = merged.where(F.col("hashtag").isNull()).select("n_est").scalar()
    return (merged.where(F.col("hashtag").isNotNull())
            .where(F.col("n_est") >= F.lit(phi - eps) * total)
            .select("hashtag", F.col("n_est").cast("bigint")))
