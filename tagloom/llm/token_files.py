"""Counting tokens per document in flat token files.

Such a file is nothing but token ids of fixed width, each document closed by an end-of-document
id; no index says where documents begin.  Files are cut into blocks that tasks read by offset and
search in one array operation.  A document may cross blocks: within a file, a running maximum over
the blocks' last separators gives each block the end of the document before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.text import saved


def count_tokens(spark: SparkSession, folder: str, separator: int, token_type: str = "uint16",
                 block_bytes: int = 8 << 20, blocks_per_task: int = 128) -> DataFrame:
    """Documents of all token files in ``folder``, as ``file, document, first_token, n_tokens, closed``.

    ``document`` numbers a file's documents from 0 and ``n_tokens`` leaves out the separator, so two
    separators in a row enclose an empty document.  Tokens after the last separator are a document
    that isn't ``closed``.  Bytes that don't fill a token at the end of a file are ignored, as are
    files whose names start with a dot or underscore.  A folder without files gives no rows.

    A task reads its blocks one after the other, at most about ``blocks_per_task`` of them.
    """
    store, root = fs.FileSystem.from_uri(folder)
    width = np.dtype(token_type).itemsize
    listed = [(f.base_name, f.size // width) for f in store.get_file_info(fs.FileSelector(root))
              if f.is_file and f.base_name[0] not in "._"]
    files = spark.createDataFrame(listed, "file string, tokens bigint")
    step = block_bytes // width
    blocks = (files.where("tokens > 0")
              .select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / step))).alias("block")))
    n_blocks = sum(-(-tokens // step) for _, tokens in listed)
    usual = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_tasks = max(usual, -(-n_blocks // blocks_per_task), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(f"{top}/{row['file']}") as file:
                    start = row["block"] * step
                    data = file.read_at(min(step, row["tokens"] - start) * width, start * width)
                ends = np.flatnonzero(np.frombuffer(data, token_type) == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends), pa.string()), pa.array(np.full(len(ends), row["block"])),
                     pa.array(np.arange(len(ends))), pa.array(ends)], ["file", "block", "place", "end"])

    found = saved(blocks.repartition(n_tasks, "file", "block")
                  .mapInArrow(search, "file string, block bigint, place bigint, end bigint"), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.groupBy("file", "block").agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("n"))
                .select("file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents")))
    previous = F.lag("end").over(Window.partitionBy("file", "block").orderBy("place"))
    closed = (found.withColumn("previous", previous).join(stitched, ["file", "block"])
              .withColumn("first_token", F.coalesce("previous", "before") + 1)
              .select("file", (F.col("documents") + F.col("place")).alias("document"), "first_token",
                      (F.col("end") - F.col("first_token")).alias("n_tokens"), F.lit(True).alias("closed")))
    ends = found.groupBy("file").agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("document"))
    first = F.coalesce(F.col("last") + 1, F.lit(0))
    rest = (files.join(ends, "file", "left").where(F.col("tokens") > first)
            .select("file", F.coalesce("document", F.lit(0)).alias("document"), first.alias("first_token"),
                    (F.col("tokens") - first).alias("n_tokens"), F.lit(False).alias("closed")))
    return closed.unionByName(rest)
