"""Tables kept current by upserts that rewrite only the buckets they touch.

Rows are dealt to a fixed number of buckets by a hash of their key.  An upsert reads the buckets that
its changes fall into, merges them and writes those buckets anew; a small manifest then names the
folder that holds each bucket.  Readers follow the newest complete manifest, so they never see half an
upsert, and an upsert that is repeated after a failure changes nothing or starts from the state before
it.  Folders that no manifest names any more stay until they are removed from outside.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class BucketedTable:
    """A table at ``path``, dealt into ``buckets`` by the columns ``keys``.

    Choose as many buckets as give each about 100 MB; their number can't change later.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    buckets: int = 16

    def _path(self, spark: SparkSession, name: str):
        """A path inside the table, and the file system it lies in."""
        sc = spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _found(self, spark: SparkSession, pattern: str) -> list[str]:
        path, files = self._path(spark, pattern)
        return [f.getPath().getName() for f in files.globStatus(path) or []]

    def _manifest(self, spark: SparkSession, before: int | None = None) -> tuple[int, dict[int, tuple[str, int]]]:
        """The newest complete version (-1 for none), and the folder of every bucket with rows and the version that wrote it."""
        complete = [int(name.removesuffix(".json")) for name in self._found(spark, "manifest/*.json")]
        version = max((v for v in complete if before is None or v < before), default=-1)
        if version < 0:
            return version, {}
        path, files = self._path(spark, f"manifest/{version}.json")
        stream = files.open(path)
        try:
            held = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        if held["buckets"] != self.buckets:
            raise ValueError(f"{self.path} has {held['buckets']} buckets, not {self.buckets}")
        return version, {bucket: (folder, written) for bucket, folder, written in held["folders"]}

    def _write_manifest(self, spark: SparkSession, version: int, folders: dict[int, tuple[str, int]]) -> None:
        """Written under another name first, so a manifest is there whole or not at all."""
        unfinished, files = self._path(spark, f"manifest/{uuid.uuid4().hex}")
        out = files.create(unfinished, False)
        out.write(json.dumps({"buckets": self.buckets, "folders": [(b, *at) for b, at in folders.items()]}).encode())
        out.close()
        if not files.rename(unfinished, self._path(spark, f"manifest/{version}.json")[0]):
            raise RuntimeError(f"version {version} of {self.path} was written by someone else meanwhile")

    def _rows(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}/bucket={b}" for b, folder in sorted(folders.items())])

    def version(self, spark: SparkSession) -> int:
        """Number of the newest complete upsert, -1 before the first."""
        return self._manifest(spark)[0]

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows."""
        return self._rows(spark, {b: folder for b, (folder, _) in self._manifest(spark)[1].items()})

    def written_by(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows of the buckets that an upsert wrote."""
        return self._rows(spark, {b: folder for b, (folder, v) in self._manifest(spark, version + 1)[1].items() if v == version})

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Write ``merge(current rows, changes)`` for the buckets that ``changes`` fall into, as ``version``.

        ``merge`` sees whole buckets and returns their new rows; its rows keep the keys of what went in.
        Nothing happens if ``version`` is complete already.
        """
        spark = changes.sparkSession
        if self._found(spark, f"manifest/{version}.json"):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = {r.bucket for r in changes.select(bucket.alias("bucket")).distinct().collect()}
        _, current = self._manifest(spark, version)
        folder = f"data/version={version}-{uuid.uuid4().hex}"
        if touched:
            merged = merge(self._rows(spark, {b: current[b][0] for b in touched if b in current}), changes)
            # Rebalanced by bucket: one file for a small bucket, several for a large one.
            (merged.select(*self.schema.names).withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        new = {int(name.removeprefix("bucket=")): (folder, version) for name in self._found(spark, f"{folder}/bucket=*")}
        self._write_manifest(spark, version, {b: at for b, at in current.items() if b not in touched} | new)
