"""Clean and count capture lines continuously as capture files land.

One streaming query reads the capture folder.  Each batch is parsed once; its rejected lines are
appended to the quarantine table, and the latest version of every tweet in it is upserted into the tweet
table, which marks what changed.  The changes then update the other tables:

* ``counts``    occurrences per tag: plus those of a new version, minus those of the one it replaced;
* ``windowed``  the same per UTC hour of the version's timestamp;
* ``users``     every user's tags, with the number of tweets behind each spelling.

Tables are dealt into buckets (``tagloom.sources.bucketed``) and are current after every batch.  A batch
rewrites only the buckets it touches and is applied once, also when it is repeated after a restart.
Arrival order never changes the result: the tables equal the batch jobs over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tagloom import schemas
from tagloom.functions import fold
from tagloom.operators import ingest
from tagloom.operators.hashtags import check_k, top_per_group, utc_hour
from tagloom.operators.versions import MARKED, latest_versions, merge_marking_changes
from tagloom.sources.bucketed import BucketedTable

TWEETS = "tweets"
REJECTED = "rejected"
COUNTS = "counts"
WINDOWED = "windowed"
USERS = "users"
ALL_OUTPUTS = frozenset({TWEETS, REJECTED, COUNTS, WINDOWED, USERS})

_LINE_COLUMNS = ["source_file", "line_offset", "line", "arrived_at"]
_COUNTS = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("n", T.LongType())])
_WINDOWED = T.StructType([T.StructField("window_start", T.TimestampType()), *_COUNTS.fields])
_USERS = T.StructType([*schemas.USER_HASHTAGS.fields, T.StructField("uses", T.ArrayType(_COUNTS))])
_TABLES = {TWEETS: (MARKED, ("id",)), COUNTS: (_COUNTS, ("hashtag",)), WINDOWED: (_WINDOWED, ("window_start", "hashtag")),
           USERS: (_USERS, ("user_id", "user_name"))}
BUCKETS = 16


def table(root: str, name: str, buckets: int = BUCKETS) -> BucketedTable:
    """One of the tables under ``root``."""
    return BucketedTable(f"{root.rstrip('/')}/{name}", *_TABLES[name], buckets)


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A capture folder (parquet files of raw lines) as a stream, with the fixed line schema.

    New files are taken oldest first.  ``path`` may also name one parquet file or a glob.
    """
    reader = spark.readStream.schema(schemas.TWEET_LINES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet"):
        # A single-file table: a one-name glob lets the file source list the file itself.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


# Readers ------------------------------------------------------------------------------------

def tweet_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """The tweet table: the latest version per id."""
    return table(root, TWEETS, buckets).read(spark).select(*schemas.TWEET_COLUMNS)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table (empty when nothing was written yet)."""
    try:
        saved = spark.read.schema(schemas.REJECTED_LINES).parquet(f"{root.rstrip('/')}/{REJECTED}")
        return saved.select(*schemas.REJECTED_LINES.names)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schemas.REJECTED_LINES)


def hashtag_counts(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Current occurrence counts per tag."""
    return table(root, COUNTS, buckets).read(spark)


def windowed_counts(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Current occurrence counts per (UTC hour window, tag)."""
    return table(root, WINDOWED, buckets).read(spark).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "hashtag", "n")


def trending(spark: SparkSession, root: str, k: int = 10, buckets: int = BUCKETS) -> DataFrame:
    """The K most used tags of every hour window."""
    check_k(k)
    return top_per_group(windowed_counts(spark, root, buckets), "window_start", k,
                         [F.col("n").desc(), F.col("hashtag").asc()], ["hashtag", "n"])


def user_sets(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Current per-user hashtag sets."""
    return table(root, USERS, buckets).read(spark).select("user_id", "user_name", "hashtags")


# Upserts --------------------------------------------------------------------------------------

def _summed(*keys: str):
    """Merge that adds the changes in ``n`` to the current rows; rows that reach zero go."""
    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        return (current.unionByName(changes.select(*current.columns)).groupBy(*keys)
                .agg(F.sum("n").alias("n")).where(F.col("n") != 0))

    return merge


def _merge_users(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Users with the changed uses of their tags; a null tag carries the number of a user's tweets."""
    user = ["user_id", "user_name"]
    uses = current.select(*user, F.explode("uses").alias("use")).select(*user, "use.*")
    totals = _summed(*user, "hashtag")(uses, changes)
    folded = F.array_sort(F.transform(F.filter("uses", lambda u: u["hashtag"].isNotNull()),
                                      lambda u: F.struct(fold(u["hashtag"]).alias("key"), u["hashtag"].alias("tag"))))
    # Sorted by fold, then bytes: the first spelling of every fold stays.
    kept = F.filter("folded", lambda p, i: (i == 0) | (F.get("folded", i - 1)["key"] != p["key"]))
    return (totals.groupBy(*user).agg(F.collect_list(F.struct("hashtag", "n")).alias("uses"))
            .withColumn("folded", folded).select(*user, F.transform(kept, lambda p: p["tag"]).alias("hashtags"), "uses"))


def _apply_batch(lines: DataFrame, batch: int, root: str, max_lag_ms: int | None, outputs: frozenset[str], buckets: int) -> None:
    """Apply one batch of raw lines to the tables under ``root``."""
    spark = lines.sparkSession
    parsed = ingest.classify_lines(lines, _LINE_COLUMNS).persist()
    try:
        if REJECTED in outputs:
            # A repeated batch replaces what its own first attempt wrote.
            (parsed.where("reason is not null").select(*schemas.REJECTED_LINES.names)
             .write.mode("overwrite").parquet(f"{root.rstrip('/')}/{REJECTED}/batch={batch}"))
        if not outputs - {REJECTED}:
            return
        valid = parsed.where("reason is null")
        if max_lag_ms is not None:
            valid = valid.where(F.floor(F.unix_micros("arrived_at") / 1000) - F.col("timestamp_ms") <= max_lag_ms)
        table(root, TWEETS, buckets).upsert(latest_versions(valid), merge_marking_changes, batch)
    finally:
        parsed.unpersist()
    changed = table(root, TWEETS, buckets).written_by(spark, batch).where("change is not null")
    new = changed.select("timestamp_ms", "user_id", "user_name", "hashtags", F.lit(1).cast("bigint").alias("n"))
    versions = new.unionByName(changed.where("old is not null").select("old.*", F.lit(-1).cast("bigint").alias("n")), allowMissingColumns=True)
    uses = versions.select("timestamp_ms", "user_id", "user_name", F.explode("hashtags").alias("hashtag"), "n")
    if COUNTS in outputs:
        table(root, COUNTS, buckets).upsert(uses.groupBy("hashtag").agg(F.sum("n").alias("n")), _summed("hashtag"), batch)
    if WINDOWED in outputs:
        hourly = uses.groupBy(utc_hour("timestamp_ms").alias("window_start"), "hashtag").agg(F.sum("n").alias("n"))
        table(root, WINDOWED, buckets).upsert(hourly, _summed("window_start", "hashtag"), batch)
    if USERS in outputs:
        tweets = versions.select("user_id", "user_name", F.lit(None).cast("string").alias("hashtag"), "n")
        table(root, USERS, buckets).upsert(tweets.unionByName(uses.drop("timestamp_ms")), _merge_users, batch)


def run_capture_stream(spark: SparkSession, source: str, root: str, max_lag_ms: int | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       outputs: frozenset[str] | None = None, buckets: int = BUCKETS):
    """Start (or resume) processing the capture folder ``source`` into the tables under ``root``.

    Progress is checkpointed under ``root``; running again with the same ``root`` resumes where the last
    run stopped.  With ``max_lag_ms``, valid lines that landed more than that after their timestamp are
    ignored.  With ``available_now`` the stream processes every file present and stops before this
    returns the query.
    """
    chosen = ALL_OUTPUTS if outputs is None else outputs
    lines = read_capture_stream(spark, source, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(lambda df, batch: _apply_batch(df, batch, root, max_lag_ms, chosen, buckets))
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
