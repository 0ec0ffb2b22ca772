"""Building a Spark session, and the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and partition counts from
# measured sizes and splits skewed join partitions; timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "tagloom", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext's checkpoint folder or the ``spark.checkpoint.dir`` setting
    (and handed to the SparkContext when only the setting has it).  A session running in local
    mode is a single machine, so without a setting it gets a fresh temporary folder; on a
    cluster the setting must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tagloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured



def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs once instead of
    once for the eager count and once more for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    result = cached.checkpoint()
    cached.unpersist()
    return result
