"""Assigning rows to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no table to keep.
The key walks through ever higher shard numbers, drawing each jump from a hash of the key and
the shard it stands on, and stays on the last one that exists.  Appending a shard therefore
moves only the keys that jump into it, about one in the new number of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key makes about ln(shards) jumps; more than 64 have a chance below 1e-15 even for a million shards.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, 0 to ``shards - 1``; a null key has a fixed shard like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(2 ** 31))
        onward = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).alias("next"))
        return F.when(state["next"] < shards, onward).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump,
                       lambda state: state["shard"].cast("int"))


def with_slots(rows: DataFrame, order: list[str], rows_per_bucket: int = 50_000) -> DataFrame:
    """Add ``slot``: the row's place in its ``shard``, without gaps from 0.

    A shard may hold any number of rows, so none is sorted as a whole: its rows are dealt to
    buckets of about ``rows_per_bucket`` by a hash of ``order``, numbered inside their bucket,
    and moved up by the size of the shard's earlier buckets.
    """
    per_shard = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(per_shard // rows_per_bucket + 1)))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*order))
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_start"))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard, slot and the shard under one more shard, for every document.

    ``size`` is the UTF-8 length of the text plus one; a null text counts as empty.  Rows with
    equal ids share a shard and get slots of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"))
    return with_slots(placed, ["doc_id", "text_crc32", "size"])


def add_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (replacing columns of those names).

    A row without an id goes where its content says.
    """
    # Whole rows are packed, so that no column of theirs can clash with the ones added here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       F.col(id_col).alias("key")).withColumn("content", F.xxhash64("row"))
    placed = rows.withColumn("shard", jump_shard(F.coalesce("key", "content"), shards))
    return with_slots(placed, ["key", "content"]).select("row.*", "shard", "slot")
