"""Parquet stage tables and raw capture lines.

Stage tables are read with their fixed schema, so a scan reads only the columns a query
uses.  Writes fail when the target exists, like the batch programs they replace: a job never
overwrites an earlier result by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom import schemas
from tagloom.session import checkpoint_root


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a saved parquet table, with a fixed schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Save a stage table as parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables, with its fixed schema where one is known."""
    known = {
        "tweet_lines": schemas.TWEET_LINES,
        "tweet_records": schemas.TWEETS,
        "user_tag_sets": schemas.USER_HASHTAGS,
        "triplet_groups": schemas.TRIPLET_USERS,
    }
    return read_table(spark, table_path(folder, name), known.get(name))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a file or folder of JSON-lines capture files (compressed files decoded by extension).

    Gives ``source_file``, ``line`` and the file's modification time as ``arrived_at``.
    The text source does not expose byte offsets, so ``line_offset`` is null here.
    """
    text = spark.read.format("text").load(path)
    return text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_offset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def measured_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files of a saved table, from the file listing."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder, for intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster names
    a folder every executor can reach.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
