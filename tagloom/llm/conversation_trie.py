"""The prefix trie of conversations: which openings they share, and what storing each once would save.

A node is a sequence of first turns; its members are the conversations that start with it.  Turns
become 64-bit ids, and conversations are dealt to shards by ranges of their id sequences, with the
conversation's id last, so that even equal conversations split.  Within a shard the padded matrix of
turn ids is sorted, and columns that changed up to a depth mark where its nodes start; all figures of
a node are then sums over its rows.  Every shard also sees the row before and the row after it, so
sums of a node that lies in several shards add up to the right ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.text import saved

PAD = np.iinfo(np.int64).min
COLUMNS = 64  # of the matrix at a time, so that one long conversation doesn't widen all others
PIECE = 1000  # ids
SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
PARTS = ("key binary, parent_key binary, shard int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_bytes bigint, ends_sha256 string, ends array<string>")


class Turns:
    """Sequences of turn ids, with the bytes of each turn's text."""

    def __init__(self, ids: pa.Array, sizes: pa.Array):
        self.length = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.ids, self.sizes = (np.append(pc.list_flatten(x).to_numpy(), PAD) for x in (ids, sizes))

    def block(self, rows: np.ndarray, first: int) -> np.ndarray:
        """Turn ids ``first`` to ``first + COLUMNS`` of some rows, padded at the end."""
        columns = first + np.arange(COLUMNS)
        inside = columns < self.length[rows, None]
        return self.ids[np.where(inside, self.start[rows, None] + columns, -1)]

    def order(self, last_key: np.ndarray) -> np.ndarray:
        """Rows sorted by their ids, a prefix before what extends it; ties by ``last_key``."""
        rank = np.zeros(len(self.length), np.int64)
        for first in reversed(range(0, max(self.length, default=0), COLUMNS)):
            rows = np.flatnonzero(self.length > first)
            keys = np.column_stack([self.block(rows, first), rank[rows]])
            order = np.lexsort(keys.T[::-1])
            rank[rows[order]] = np.cumsum(np.append(True, (keys[order[1:]] != keys[order[:-1]]).any(1)))
        return np.lexsort([last_key, rank])

    def shared_with_previous(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row shares with the row before it in ``order``."""
        shared, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
        for first in range(0, max(self.length, default=0), COLUMNS):
            ids = self.block(order[open_], first)
            changed = np.logical_or.accumulate((ids != self.block(order[open_ - 1], first)) | (ids == PAD), axis=1)
            shared[open_] += (~changed).sum(1)
            open_ = open_[~changed[:, -1]]
        return shared


def _path_keys(turns: Turns, row: int, depth: int) -> list[bytes]:
    """Names of the nodes on a row's path, from the root down to ``depth``."""
    digest, names = hashlib.sha256(), []
    for i in range(depth + 1):
        names.append(digest.digest())
        digest.update(turns.ids[turns.start[row] + i].tobytes())
    return names


def _shard_nodes(conversations: pa.Table, around: pa.Table) -> Iterator[dict]:
    """Columns of the nodes of one shard, depth by depth; ``key`` names those that reach into another."""
    table = pa.concat_tables([conversations.select(["conv_id", "ids", "sizes"]), around.select(["conv_id", "ids", "sizes"])]).combine_chunks()
    turns = Turns(*(table.column(c).combine_chunks() for c in ("ids", "sizes")))
    conv_ids = table.column("conv_id").to_numpy()
    side = np.concatenate([np.zeros(len(conversations), np.int64), around.column("side").to_numpy()])
    order = turns.order(conv_ids)
    order = order[np.argsort(side[order], kind="stable")]
    shared = turns.shared_with_previous(order)
    before, after = (side == -1).any(), (side == 1).any()
    following = np.append(shared[1:], -1)
    if not before:
        shared[0] = -1
    keep = slice(int(before), len(order) - int(after))
    order, shared, following = order[keep], shared[keep], following[keep]

    length, convs, start = turns.length[order], conv_ids[order], turns.start[order]
    closes_leaf = following < length
    # Bytes of a row's turns up to those it shares with the row before, and up to the depth before this one.
    total = np.append(0, np.cumsum(turns.sizes[:-1]))
    shared_bytes = total[start + np.maximum(shared, 0)] - total[start]
    first_path = _path_keys(turns, order[0], shared[0])
    last_path = _path_keys(turns, order[-1], following[-1])
    parent = np.zeros(len(order), np.int64)
    parent_key = np.full(len(order), None, object)
    rows = np.arange(len(order))
    for depth in range(int(length.max()) + 1):
        rows = rows[length[rows] >= depth]
        starts = np.flatnonzero(np.append(True, shared[rows[1:]] < depth))
        sums = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        members = np.diff(np.append(starts, len(rows)))
        smallest = np.minimum.reduceat(convs[rows], starts)
        above = total[start[rows] + max(depth - 1, 0)] - total[start[rows]]
        key = np.full(len(starts), None, object)
        if depth < len(first_path):
            key[0] = first_path[depth]
        if depth < len(last_path):
            key[-1] = last_path[depth]
        ending = sums(length[rows] == depth)
        digests, ends = np.full(len(starts), hashlib.sha256().hexdigest(), object), np.full(len(starts), None, object)
        for node in np.flatnonzero(ending):
            ids = convs[rows[starts[node]:starts[node] + ending[node]]].astype(str)
            if key[node] is None:
                digests[node] = hashlib.sha256(",".join(ids).encode()).hexdigest()
            else:
                ends[node] = [",".join(ids[i:i + PIECE]) for i in range(0, len(ids), PIECE)]
        yield {
            "key": key, "parent_key": parent_key[rows[starts]], "conv_id": smallest, "depth": np.full(len(starts), depth),
            "parent_conv_id": np.where(depth > 0, parent[rows[starts]], None), "n_convs": members,
            "n_children": sums((length[rows] > depth) & (shared[rows] <= depth)), "n_leaves": sums(closes_leaf[rows]),
            "saved_bytes": sums(np.where(shared[rows] >= depth, shared_bytes[rows] - above, 0)), "ends_sha256": digests, "ends": ends}
        parent[rows], parent_key[rows] = np.repeat(smallest, members), np.repeat(key, members)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, whose pieces come in order; only one state is held."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != name:
                done += [(name, digest.hexdigest())] if name else []
                name, digest = row["key"], hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["key", "ends_sha256"])
    if name:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text", shard_turns: int = 500_000) -> DataFrame:
    """Nodes of the prefix trie of all conversations, the root (depth 0, without a turn) included.

    ``turns`` has a row per turn; ``conversations`` may list further ids, whose conversations have no
    turns.  Turns are ordered by ``turn_col`` (null first, ties by content) and equal when role and text
    are; null counts as empty.  Rows without an id take no part.  Extra columns don't matter.

    Returns per node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or below it),
    ``saved_bytes`` (UTF-8 bytes of text that its members repeat from here on) and ``ends_sha256``
    (digest of the comma-joined ascending ids of the members that end here).  The node's last turn is
    turn number ``depth`` of conversation ``conv_id``.  Without conversations there are no nodes.

    A conversation's turns, 24 bytes each, must fit into a task's memory.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.greatest(F.xxhash64(role, text), F.lit(int(PAD) + 1)).alias("id"),
                    F.octet_length(text).cast("bigint").alias("size"))
    told = turns.select(F.col(id_col).cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col(id_col).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    sequences = saved(told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                      .select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes")), "conversations")
    n_turns = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = max(-(-n_turns // shard_turns), spark.sparkContext.defaultParallelism)
    sharded = saved(sequences.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()), "conversation-shards")

    row = F.struct("ids", "conv_id", "sizes")
    edges = sharded.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    by_shard = Window.orderBy("shard")
    around = (edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
        .select("shard", F.explode(F.array(F.struct(F.lit(-1).cast("bigint").alias("side"), F.col("before").alias("row")),
                                           F.struct(F.lit(1).cast("bigint").alias("side"), F.col("after").alias("row")))).alias("edge"))
        .where("edge.row is not null").select("shard", "edge.side", "edge.row.*"))

    types = {"binary": pa.binary(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "int": pa.int32(), "bigint": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in PARTS.split(", "))])

    def nodes(table: pa.Table, others: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        found = [pa.table({**{k: pa.array(v, schema.field(k).type) for k, v in part.items()},
                           "shard": pa.array(np.full(len(part["key"]), shard), pa.int32())}).select(schema.names)
                 for part in _shard_nodes(table, others)]
        return pa.concat_tables(found)

    parts = saved(sharded.groupBy("shard").cogroup(around.groupBy("shard")).applyInArrow(nodes, PARTS), "trie-parts")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    split = parts.where("key is not null")
    pieces = split.select("key", "shard", F.posexplode("ends").alias("piece", "ids"))
    digests = pieces.repartition("key").sortWithinPartitions("key", "shard", "piece").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    joined = saved(split.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                            F.first("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in SUMS])
                   .join(digests, "key", "left")
                   .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))), "trie-joined")
    whole = parts.where("key is null")
    under_joined = (whole.where("parent_key is not null").select("parent_key", *[c for c in columns if c != "parent_conv_id"])
                    .unionByName(joined.where("depth > 0").select("parent_key", *[c for c in columns if c != "parent_conv_id"])))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    root = joined.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (whole.where("parent_key is null").select(*columns)
            .unionByName(under_joined.join(parents, "parent_key").select(*columns)).unionByName(root.select(*columns)))
