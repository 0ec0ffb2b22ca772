"""Linking documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct shingles overlap enough; linked documents form
groups, also through others.  No link is lost and no group of copies is expanded into pairs.

1. Equal sets are one node from the start, however many documents share them.
2. Shingles are dealt to groups by hash, more groups than the two sets of a link can differ in
   shingles, so several groups are the same in both.  Each set leaves out as many of its groups, the
   most frequent ones, as it can without losing the rarest group of a link.  Documents that only share
   a passage hardly ever have an equal group left; those that do meet.
3. Nodes that meet, also through others, are compared in one place.  There the number of shingles
   in each of a few groups is a point, points lie in pages under their largest coordinates, and the
   sum of the smaller coordinates bounds the overlap of two sets from above.  Only pairs that pass
   the bound for the page, the point and a finer point are compared shingle by shingle, and only where they
   aren't connected yet.  Places with more than ``block_shingles`` are cut into blocks and every
   two blocks are compared, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.hashing import mixed, shingle_sets
from tagloom.llm.text import broadcast_if_small, saved
from tagloom.operators.graph import components

COORDINATES, FINE = 32, 1024
PAGE = 64
SIZE_STEP = 1.5


def _size_class(n: int) -> int:
    return int(np.ceil(np.log(n) / np.log(SIZE_STEP)))


def signatures(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Hashes of a set's shingle groups for each class of set sizes it belongs to, and how many may be left out.

    Two sets that link share a class.  In it they have one more group in common than ``spare``, counting
    groups that are empty in both.  A set with at most ``spare`` empty groups leaves those out, and may
    leave out as many more of its most frequent ones as make up ``spare``: the rarest common group has at
    least that many common ones before it.  Other sets keep all groups.
    """
    n = len(shingles)
    out = []
    for size_class in sorted({_size_class(n), _size_class(max(n, n * 100 // percent))}) if n else []:
        largest = int(SIZE_STEP ** size_class) + 1
        differences = 2 * largest * (100 - percent) // (100 + percent)
        if not differences:
            continue
        spare = 2 + differences // 4
        groups = differences + 1 + spare
        group = (shingles >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        ordered = group[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        content = np.zeros(groups, np.uint64)
        content[ordered[starts].astype(np.int64)] = np.add.reduceat(mixed(shingles[order]), starts)
        empty = groups - len(starts)
        wanted = np.arange(groups) if empty > spare else ordered[starts].astype(np.int64)
        hashes = mixed(mixed(content[wanted] + np.uint64(size_class)) + wanted.astype(np.uint64))
        out.append((max(0, spare - empty), (hashes >> np.uint64(16)).view(np.int64)))
    return out


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every group of ``sets``; one less than its members for each group."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    fine = np.array([np.bincount((s % np.uint64(FINE)).astype(np.int64), minlength=FINE) for s in sets], np.int32)
    points = fine.reshape(len(sets), COORDINATES, -1).sum(2)
    starts = np.arange(0, len(sets), PAGE)
    corners, least = np.maximum.reduceat(points, starts), sizes[starts]
    open_ = np.ones(len(sets), bool)
    links = []
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed], queue = False, [seed]
        while queue:
            a = queue.pop()
            # Sets outside these sizes can't reach the similarity.
            low = np.searchsorted(sizes, -(-sizes[a] * percent // 100)) // PAGE
            high = -(-np.searchsorted(sizes, sizes[a] * 100 // percent, "right") // PAGE)
            pages = ((100 + percent) * np.minimum(corners[low:high], points[a]).sum(1)
                     >= percent * (sizes[a] + least[low:high]))
            near = low * PAGE + np.flatnonzero(np.repeat(pages, PAGE)[:len(sets) - low * PAGE]
                                               & open_[low * PAGE:high * PAGE])
            for counts in (points, fine):
                near = near[(100 + percent) * np.minimum(counts[near], counts[a]).sum(1) >= percent * (sizes[a] + sizes[near])]
            for b in near:
                at = np.minimum(np.searchsorted(sets[a], sets[b]), sizes[a] - 1)
                common = int((sets[a][at] == sets[b]).sum())
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    links.append((int(order[a]), int(order[b])))
                    open_[b] = False
                    queue.append(int(b))
    return links


def group_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", block_shingles: int = 4_000_000) -> DataFrame:
    """Group of every document among those linked at ``percent`` Jaccard similarity or more.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id in the group), a row per input
    row.  ASCII letters count as lower case.  A text shorter than ``words`` words is one shingle;
    one without words, or null, links with nothing.  Rows without an id get no group.  An empty
    table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def keys(shingles: np.ndarray) -> bytes:
        return np.array([shingles.sum(), mixed(shingles).sum()], np.uint64).tobytes()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), keys(s)) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "key"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows = set(), []
            for doc_id, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
                if (key := keys(shingles)) not in seen:  # one of equal sets is enough
                    seen.add(key)
                    rows += [(doc_id, spare, hashes) for spare, hashes in signatures(shingles, percent)]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["doc_id", "spare", "signatures"])

    summary = saved(texts.mapInArrow(summarise, "doc_id bigint, n_shingles bigint, key binary"), "shingle-summaries")
    wordy = summary.where("n_shingles > 0 and doc_id is not null")
    nodes = saved(wordy.groupBy("key").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n")), "shingle-sets")
    signed = (texts.where("doc_id is not null").mapInArrow(sign, "doc_id bigint, spare int, signatures array<bigint>")
              .select("doc_id", "spare", F.explode("signatures").alias("signature")))
    # A window rather than a count and a join, so that signatures are shuffled once; long windows spill.
    repeated = saved(signed.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("sets > 1"), "signatures")
    frequent_first = Window.partitionBy("doc_id", "spare").orderBy(F.desc("sets"), "signature")
    kept = (repeated.repartition("doc_id").withColumn("place", F.row_number().over(frequent_first)).where("place > spare")
            .join(wordy.join(nodes.select("key", "node"), "key").select("doc_id", "node"), "doc_id"))
    same = Window.partitionBy("signature")
    met = saved(kept.select("node", F.min("node").over(same).alias("hub"), F.max("node").over(same).alias("last"))
                .where("hub < last").select("node", "hub").distinct(), "meetings")
    # Sets that meet in many signatures share most hubs: each set keeps its first one, tied to its others only once.
    first = F.min("hub").over(Window.partitionBy("node"))
    ties = saved(met.withColumn("first", first).select(F.explode(F.array("node", "hub", "first")).alias("node"), F.col("first").alias("hub"))
                 .distinct(), "ties")
    places = components(ties.select("node"), ties)

    # Sets that link share one of these classes of sizes, so each class of a place is compared by itself.
    classes = F.array_distinct(F.transform(
        F.array(F.col("n"), F.floor(F.col("n") * 100 / percent)), lambda n: F.ceil(F.log(n) / F.lit(float(np.log(SIZE_STEP))))))
    sized = places.join(nodes.select("node", "n"), "node").select("node", "component", "n", F.explode(classes).alias("class"))
    blocks = saved(sized.groupBy("component", "class").agg(
        F.count(F.lit(1)).alias("sets"), (F.floor(F.sum("n") / block_shingles) + 1).alias("blocks")).where("sets > 1"), "places")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(own)).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own))
    tasks = F.transform(others, lambda other: F.struct("class", F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    placed = saved(sized.join(blocks, ["component", "class"]).groupBy(F.col("node").alias("doc_id"), "component")
                   .agg(F.flatten(F.collect_list(tasks)).alias("tasks")), "comparisons")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), batch.column("tasks"), sets],
                ["node", "component", "tasks", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_pylist()
        links = linked_pairs([np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], percent)
        return pa.table({"node": pa.array([ids[b] for _, b in links], pa.int64()),
                         "hub": pa.array([ids[a] for a, _ in links], pa.int64())})

    compared = (texts.join(broadcast_if_small(placed), "doc_id")
                .mapInArrow(as_sets, "node bigint, component bigint, tasks array<struct<class:bigint,low:bigint,high:bigint>>, shingles binary")
                .select("node", "component", F.explode("tasks").alias("task"), "shingles")
                .select("node", "component", "task.*", "shingles")
                .groupBy("component", "class", "low", "high").applyInArrow(compare, "node bigint, hub bigint"))
    links = saved(compared, "links")
    members = links.unionByName(links.select(F.col("hub").alias("node"), "hub"))
    grouped = components(members.select("node"), members)
    final = saved(nodes.join(grouped, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component_id")), "groups")
    return (summary.join(final, "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
