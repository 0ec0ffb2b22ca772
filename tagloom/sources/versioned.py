"""Tables updated in place by writing numbered versions.

A versioned table is a folder of ``version=N`` sub-folders; readers take the highest
complete version.  An update writes version N + 1 next to the others, so readers never see
a half-written table, earlier versions stay available, and a failed update leaves the table
as it was.  Nothing is deleted.

A table that only grows can save in each version just what is new; ``read_all`` then reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _versions(spark: SparkSession, path: str, file: str = "") -> list[int]:
    """Numbers of the version folders at ``path``, or of those holding ``file``."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*{file}")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(re.search(r"/version=(\d+)", str(f.getPath()))[1]) for f in found]


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest complete version of the table at ``path``, or None when it has none."""
    return max(_versions(spark, path, "/_SUCCESS"), default=None)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of the table, with its fixed schema."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no versioned table at {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={version}")


def read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete versions, with the number of theirs in ``version``; no rows without one."""
    path = path.rstrip("/")
    schema = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    complete = [f"{path}/version={version}" for version in sorted(_versions(spark, path, "/_SUCCESS"))]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*complete)


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns its number.

    The rows are computed before the new version folder exists, so a table may be rewritten
    from its own previous version.
    """
    version = max(_versions(df.sparkSession, path), default=-1) + 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")
    return version
