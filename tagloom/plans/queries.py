"""Named queries over a folder holding the capture and stage tables.

Each function takes a Spark session and the folder that holds ``tweet_lines.parquet``,
``tweet_records.parquet``, ``user_tag_sets.parquet`` and ``triplet_groups.parquet``, and
returns the query's result as a DataFrame.  Most only describe it; those named after a report or
a job also write their tables and text files into a fresh work folder and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.functions import user_label
from tagloom.operators import (
    accounts,
    audiences,
    capture,
    cooccurrence,
    graph,
    hashtags,
    ingest,
    level_shifts,
    mining,
    revisions,
    sketches,
    tag_graph,
    triplets,
    versions,
)
from tagloom.plans import upkeep
from tagloom.session import checkpointed
from tagloom.sources import keyvalue
from tagloom.sources.tables import measured_bytes, read_named, read_table, table_path, work_folder, write_table
from tagloom.sources.versioned import read_latest, write_next
from tagloom.streaming import capture as stream


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "tweet_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "tweet_records")


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(_records(spark, folder))


def _user_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "user_tag_sets")


def _triplet_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "triplet_groups")


# Raw capture lines ------------------------------------------------------------------------

def parse_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed into the nine typed fields, null where unusable."""
    return ingest.parse_tweet_lines(_lines(spark, folder))


def valid_tweet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose required fields are all usable, every version and copy kept."""
    return ingest.valid_tweet_rows(_lines(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw line counts per outcome."""
    return ingest.rejection_summary(_lines(spark, folder))


def hashtag_counts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrence counts over the tweets cleaned from the raw lines."""
    return hashtags.hashtag_counts(ingest.clean_tweets(_lines(spark, folder)))


def top_hashtags_from_raw(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K most used hashtags over the tweets cleaned from the raw lines."""
    return hashtags.top_hashtags(hashtag_counts_from_raw(spark, folder), k)


def retweeted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose posts are retweeted: how often, and by how many accounts."""
    return ingest.retweeted_accounts(_lines(spark, folder))


# Typed tweet versions ---------------------------------------------------------------------

def latest_tweet_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet id, its latest version."""
    return _latest(spark, folder)


def hashtag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hashtag occurrence in the latest tweet versions."""
    return hashtags.hashtag_occurrences(_latest(spark, folder))


def tweet_version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tweet id: versions captured and their time range."""
    return versions.version_stats(_records(spark, folder))


def tags_per_tweet_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of hashtags per tweet."""
    return hashtags.tags_per_tweet(_latest(spark, folder))


def hashtag_counts_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag counts with case variants merged."""
    return hashtags.folded_counts(_latest(spark, folder))


def hashtag_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Case variants of tags written more than one way."""
    return hashtags.spelling_groups(_latest(spark, folder))


def hashtag_retweet_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: occurrences in original posts versus retweets."""
    return hashtags.retweet_split(_latest(spark, folder))


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per UTC day."""
    return hashtags.daily_counts(_latest(spark, folder))


def hashtag_adoption_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How each hashtag spreads: accounts using it per UTC day, new ones, and all so far."""
    return hashtags.adoption(_latest(spark, folder))


def top_hashtags_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K most used hashtags of each UTC day."""
    return hashtags.top_hashtags_per_day(_latest(spark, folder), k)


def hashtag_bursts(spark: SparkSession, folder: str, min_count: int = 5, factor: float = 4.0) -> DataFrame:
    """Hours in which a tag is used far more than in the 24 hours before."""
    return hashtags.bursts(_latest(spark, folder), min_count, factor)


def hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First capture of each hashtag over all versions."""
    return hashtags.first_seen(_records(spark, folder))


def retweet_reach_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: tweets carrying it and how often they were retweeted."""
    return hashtags.retweet_reach(_latest(spark, folder))


def hashtag_author_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: share of its heaviest author."""
    return hashtags.author_concentration(_latest(spark, folder))


def daily_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Log of loading the capture day by day, as it arrived, into a saved tweet table."""
    target = work_folder(spark, "daily-load")
    return upkeep.load_by_day(spark, _lines(spark, folder), f"{target}/tweets", f"{target}/log")


def purge_deleted_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned tweets without those their authors deleted, saved with tag counts and user sets."""
    return upkeep.purge_deleted(spark, _lines(spark, folder), work_folder(spark, "purged"))


# Saved user sets and triplets -------------------------------------------------------------

def hashtag_user_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tag-user edges of the saved user sets."""
    return triplets.hashtag_user_edges(_user_sets(spark, folder))


def hashtag_user_reach(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Distinct users and ids per tag, and whether the tag is popular."""
    return triplets.hashtag_user_reach(_user_sets(spark, folder), threshold)


def popular_hashtag_edges(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Edges of the tags with more than ``threshold`` users."""
    return triplets.popular_edges(triplets.hashtag_user_edges(_user_sets(spark, folder)), threshold)


def popular_hashtags_by_user(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Each user's sorted popular tags."""
    return triplets.popular_hashtags_by_user(_user_sets(spark, folder), threshold)


def user_hashtag_triplets(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Every 3-combination of each user's popular tags."""
    return triplets.user_hashtag_triplets(_user_sets(spark, folder), threshold)


def triplet_user_counts(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Users per popular-tag triplet, without building user lists."""
    return triplets.popular_triplet_counts(triplets.popular_hashtags_by_user(_user_sets(spark, folder), threshold))


def top_triplets(spark: SparkSession, folder: str, threshold: int = 100, k: int = 10) -> DataFrame:
    """The K triplets shared by the most users, from the saved user sets."""
    return triplets.top_triplets(triplet_user_counts(spark, folder, threshold), k)


def heavy_triplet_users(spark: SparkSession, folder: str, threshold: int = 100, k: int = 100) -> DataFrame:
    """Users generating the most triplets."""
    return triplets.heavy_triplet_users(_user_sets(spark, folder), threshold, k)


def popular_tag_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Popular tags and triplet rows for several thresholds."""
    return triplets.threshold_sweep(_user_sets(spark, folder))


def hashtag_pair_user_counts(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Users sharing each pair of popular tags."""
    return triplets.pair_user_counts(_user_sets(spark, folder), threshold)


# Saved triplet table ----------------------------------------------------------------------


# Capture health ---------------------------------------------------------------------------

def capture_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: size, line counts, valid lines and tweet time range."""
    return capture.file_inventory(_lines(spark, folder))


def late_line_report(spark: SparkSession, folder: str, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Valid lines that landed long after their capture timestamp."""
    valid = ingest.valid_tweet_rows(_lines(spark, folder), keep=["source_file", "line_offset", "arrived_at"])
    return capture.late_lines(valid, max_lag_ms)


def capture_gaps(spark: SparkSession, folder: str, min_hours: int = 1) -> DataFrame:
    """Stretches of UTC hours in which no capture file landed."""
    return capture.capture_gaps(_lines(spark, folder), min_hours)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines delivered more than once."""
    return capture.duplicate_lines(_lines(spark, folder))


def hourly_tweet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Valid capture volume per UTC hour of tweet time."""
    return capture.hourly_volume(ingest.valid_tweet_rows(_lines(spark, folder), keep=["line"]))


# Stage files --------------------------------------------------------------------------------


def stage_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """User sets exported as (Text, Text) key/value files and imported back."""
    out = work_folder(spark, "user-sets-records")
    keyvalue.write_sequence_file(keyvalue.user_sets_to_records(_user_sets(spark, folder)), out)
    return keyvalue.records_to_user_sets(keyvalue.read_sequence_file(spark, out))


# Co-occurrence, mining and graphs -----------------------------------------------------------

def tweet_hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tag pairs used together within single tweets."""
    return cooccurrence.tweet_pairs(_latest(spark, folder))


def tweet_level_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Tag triplets used together within single tweets."""
    return cooccurrence.tweet_triplets(_latest(spark, folder))


def hashtag_cooccurrence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Tags ranked by random-walk centrality in the tweet co-occurrence graph."""
    return cooccurrence.cooccurrence_rank(spark, _latest(spark, folder))


def similar_users_by_tags(spark: SparkSession, folder: str, min_jaccard: float = 0.5,
                          min_shared: int = 3) -> DataFrame:
    """Pairs of users with strongly overlapping tag sets."""
    return mining.similar_users(_user_sets(spark, folder), min_jaccard, min_shared)


def frequent_hashtag_itemsets(spark: SparkSession, folder: str, min_support: int = 101,
                              max_size: int = 3) -> DataFrame:
    """Tag sets of up to three tags held by at least ``min_support`` users."""
    return mining.frequent_itemsets(_user_sets(spark, folder), min_support, max_size)


def hashtag_association_rules(spark: SparkSession, folder: str, min_support: int = 101,
                              min_confidence: float = 0.5) -> DataFrame:
    """Rules 'users holding these tags also hold that tag' from the frequent tag sets."""
    user_sets = _user_sets(spark, folder)
    users_total = user_sets.select(*triplets.USER).distinct().count()
    itemsets = mining.frequent_itemsets(user_sets, min_support, 3)
    return mining.association_rules(itemsets, users_total, min_confidence)


def user_tag_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of user ids linked through chains of shared tags."""
    return graph.user_tag_components(_user_sets(spark, folder))


def triplet_user_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of user ids linked by sharing a triplet row."""
    return graph.triplet_user_communities(_triplet_groups(spark, folder))


def hashtag_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How often a tag's companions are used together as well: one tight topic, or a bridge between many."""
    return tag_graph.clustering(_latest(spark, folder))


def hashtag_audience_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Tags and users by the tightest circle they belong to, in which many users share many tags."""
    return tag_graph.audience_cores(_user_sets(spark, folder))


# How accounts post --------------------------------------------------------------------------

def coordinated_accounts(spark: SparkSession, folder: str, window_ms: int = 300_000, min_tweets: int = 2) -> DataFrame:
    """Pairs of accounts that repeatedly post the same tag within minutes of each other."""
    return accounts.coordinated_accounts(_records(spark, folder), window_ms, min_tweets)


def posting_sessions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each account's sessions of steady posting, to tell people from automated accounts."""
    return accounts.posting_sessions(_records(spark, folder), gap_ms)


# Tags over time -----------------------------------------------------------------------------

def hashtag_audience_overlap(spark: SparkSession, folder: str, chosen: str | None = None, first_day: datetime.date | None = None,
                             last_day: datetime.date | None = None) -> DataFrame:
    """Accounts per tag, and those it shares with a chosen tag, from daily summaries saved first."""
    summaries = work_folder(spark, "daily-audiences")
    audiences.save_daily_audiences(_latest(spark, folder), summaries)
    return audiences.audience_overlap(spark, summaries, chosen, first_day, last_day)


def hashtag_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady daily use of each tag: lasting changes of level, not short bursts."""
    return level_shifts.level_shifts(hashtags.daily_counts(_latest(spark, folder)))


def restated_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's tag counts as first reported and as known after late and updated tweets."""
    return revisions.restated_daily_counts(_lines(spark, folder))


def hashtag_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Which tags' tweets get deleted, and how far those had spread by then."""
    return revisions.hashtag_deletions(_lines(spark, folder))


# Sketches and samples -----------------------------------------------------------------------

def approx_hashtag_user_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct user ids per tag."""
    return sketches.approx_user_reach(_user_sets(spark, folder))


def approx_heavy_hitter_hashtags(spark: SparkSession, folder: str, phi: float = 0.01,
                                 eps: float = 0.001) -> DataFrame:
    """Tags holding at least ``phi`` of all occurrences, from bounded-memory summaries."""
    return sketches.heavy_hitters(_latest(spark, folder), phi, eps)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting users per UTC day."""
    return sketches.approx_daily_active_users(_latest(spark, folder))


def approx_tags_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of tag-set size per user."""
    return sketches.approx_set_size_quantiles(_user_sets(spark, folder))


def sampled_hashtag_counts(spark: SparkSession, folder: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """Tag counts estimated from a seeded sample of tweets."""
    return sketches.sampled_counts(_latest(spark, folder), fraction, seed)


# Learned views ------------------------------------------------------------------------------


# Streams over the capture -------------------------------------------------------------------

def _stream_root(spark: SparkSession, folder: str, name: str, max_lag_ms: int | None = None,
                 outputs: frozenset[str] | None = None) -> str:
    root = work_folder(spark, name)
    stream.run_capture_stream(spark, table_path(folder, "tweet_lines"), root, max_lag_ms=max_lag_ms,
                               outputs=outputs)
    return root


def stream_clean_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The tweet table kept current by the capture stream."""
    root = _stream_root(spark, folder, "stream-clean", outputs=frozenset({stream.TWEETS, stream.REJECTED}))
    return stream.tweet_table(spark, root)


def stream_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table filled by the capture stream."""
    root = _stream_root(spark, folder, "stream-rejected", outputs=frozenset({stream.REJECTED}))
    return stream.rejected_lines(spark, root)


def stream_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag counts kept current by the capture stream."""
    root = _stream_root(spark, folder, "stream-counts", outputs=frozenset({stream.TWEETS, stream.COUNTS}))
    return stream.hashtag_counts(spark, root)


def stream_windowed_hashtag_counts(spark: SparkSession, folder: str, max_lag_ms: int = 86_400_000) -> DataFrame:
    """Hourly event-time hashtag counts over the stream, ignoring lines later than ``max_lag_ms``."""
    root = _stream_root(spark, folder, "stream-windowed", max_lag_ms,
                        outputs=frozenset({stream.TWEETS, stream.WINDOWED}))
    return stream.windowed_counts(spark, root)


def stream_trending_hashtags(spark: SparkSession, folder: str, k: int = 10,
                             max_lag_ms: int = 86_400_000) -> DataFrame:
    """The K most used hashtags of every event-time hour over the stream."""
    root = _stream_root(spark, folder, "stream-trending", max_lag_ms,
                        outputs=frozenset({stream.TWEETS, stream.WINDOWED}))
    return stream.trending(spark, root, k)


def stream_user_hashtag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user hashtag sets kept current by the capture stream."""
    root = _stream_root(spark, folder, "stream-users", outputs=frozenset({stream.TWEETS, stream.USERS}))
    return stream.user_sets(spark, root)
