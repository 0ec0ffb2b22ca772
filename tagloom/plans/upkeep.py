"""Jobs that keep the saved tweet table current: daily loads and deletions.

``load_day`` merges the lines of one day into the saved tweet table and logs what changed.
``purge_deleted`` rebuilds the tweet table, and the results made from it, without the tweets that
delete notices name; later loads and merges take the deleted ids it saves, so they can't restore one.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom import schemas
from tagloom.operators import hashtags, ingest, users, versions
from tagloom.session import checkpointed
from tagloom.sources.tables import read_table, work_folder, write_table
from tagloom.sources.versioned import read_all, write_next

LOAD_LOG = T.StructType([T.StructField("load_date", T.DateType()), *[
    T.StructField(name, T.LongType()) for name in ("lines", "rejected", "inserted", "replaced", "tweets")]])

LOADED = T.StructType([*schemas.TWEETS.fields, T.StructField("change", T.StringType())])

#: Most tweet ids of one day that are sent to all tasks; the saved tweets are shuffled to meet more than that.
MOST_SENT_IDS = 5_000_000

#: Lines of one day in one file at most, so that several tasks can parse a busy day.
LINES_PER_FILE = 10_000


@dataclass(frozen=True)
class TweetTable:
    """The tweets saved at ``path``: every load adds a folder with the tweet versions that it changed the table to.

    So a load writes no more than its own tweets, however many are saved already.
    """

    path: str

    def loaded(self, spark: SparkSession) -> DataFrame:
        """What all loads wrote: each row with its ``change``, ``inserted`` or ``replaced``, and its load's ``version``."""
        return read_all(spark, self.path, LOADED)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current tweets, one row per id."""
        return versions.latest_versions(self.loaded(spark))


def tweet_table(path: str) -> TweetTable:
    """The tweet table that daily loads keep at ``path``."""
    return TweetTable(path)


def load_day(spark: SparkSession, lines: DataFrame, load_date: datetime.date, table: str, log: str,
             deleted: DataFrame | None = None) -> None:
    """Merge one day's raw lines into the tweet table at ``table`` and log what changed under ``log``.

    Only the day's tweets are shuffled and written; of those saved earlier, the ones with the same ids are
    looked up.  Tweets whose id is in ``deleted`` stay out.  Loading a day again leaves the tweets as they are.
    """
    parsed = ingest.classify_lines(lines, []).persist()
    valid = parsed.where("reason is null").select(*schemas.TWEET_COLUMNS)
    if deleted is not None:
        valid = valid.join(deleted.select("id"), "id", "left_anti")
    read = parsed.agg(F.count(F.lit(1)), F.count("reason")).first()
    ids = valid.select("id").distinct()
    if read[0] - read[1] <= MOST_SENT_IDS:
        ids = F.broadcast(ids)
    known = tweet_table(table).loaded(spark).join(ids, "id", "left_semi")
    changes = versions.merge_marking_changes(known, valid).where("change is not null")
    version = write_next(changes.select(*LOADED.names), table)
    parsed.unpersist()
    inserted, now = F.col("change") == "inserted", F.col("version") == version
    # Every tweet was inserted once, so the insertions of all loads are the number of tweets.
    changed = tweet_table(table).loaded(spark).agg(
        F.count_if(now & inserted), F.count_if(now & ~inserted), F.count_if(inserted)).first()
    write_table(spark.createDataFrame([(load_date, *read, *changed)], LOAD_LOG).coalesce(1), f"{log}/run={version}")


def load_by_day(spark: SparkSession, lines: DataFrame, table: str, log: str, deleted: DataFrame | None = None) -> DataFrame:
    """Load every UTC day on which lines arrived, oldest first; returns the log of all runs.

    The lines are split by day once, so that a run reads only its own.  Lines without an arrival time
    belong to no day and are left out.
    """
    by_day = work_folder(spark, "lines-by-day")
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    (lines.where("arrived_at is not null").withColumn("day", day).write.partitionBy("day")
     .option("maxRecordsPerFile", LINES_PER_FILE).parquet(by_day))
    split = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField("day", T.DateType())])).parquet(by_day)
    for (date,) in split.select("day").distinct().orderBy("day").collect():
        load_day(spark, split.where(F.col("day") == date).drop("day"), date, table, log, deleted)
    return load_log(spark, log)


def load_log(spark: SparkSession, log: str) -> DataFrame:
    """What loading each date read and changed: its latest run that changed something, or else its first."""
    runs = spark.read.schema(T.StructType([*LOAD_LOG.fields, T.StructField("run", T.LongType())])).parquet(log)
    changed = F.col("inserted") + F.col("replaced") > 0
    row = F.struct(*[name for name in LOAD_LOG.names if name != "load_date"])
    return (runs.groupBy("load_date").agg(F.max_by(row, F.struct(changed, F.when(changed, F.col("run")).otherwise(-F.col("run")))).alias("row"))
            .select("load_date", "row.*"))


def purge_deleted(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """The tweet table without deleted tweets, saved in the folder ``target`` with what follows from it.

    Writes ``deleted_ids`` (to be applied to later merges too), ``tweets``, ``hashtag_counts`` and
    ``user_hashtags``.  A notice counts wherever it stands in the capture, before or after its tweet.
    """
    parsed = checkpointed(ingest.tweets_and_notices(lines))
    write_table(parsed.where("deleted_id is not null").select(F.col("deleted_id").alias("id")).distinct(),
                f"{target}/deleted_ids")
    deleted = read_table(spark, f"{target}/deleted_ids")
    tweets = versions.latest_versions(parsed.where("valid").select(*schemas.TWEET_COLUMNS))
    write_table(tweets.join(deleted, "id", "left_anti"), f"{target}/tweets")
    kept = read_table(spark, f"{target}/tweets", schemas.TWEETS)
    write_table(hashtags.hashtag_counts(kept), f"{target}/hashtag_counts")
    write_table(users.hashtags_by_user(kept), f"{target}/user_hashtags")
    return kept
