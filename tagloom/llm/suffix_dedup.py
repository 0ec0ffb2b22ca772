"""Removing every byte of a long string that also starts earlier in the collection.

Whole texts count, as UTF-8 bytes.  Comparing all strings of 100 bytes directly would shuffle the
collection many times over, so the work is cut down first without missing any:

1. The 32-byte gram with the smallest hash in a string of 100 bytes is the string's anchor.
   Neighbouring strings with one anchor form a stretch.  Equal strings have equal anchors, so
   the strings of a stretch are unique where its anchor occurs only once.
2. Stretches with repeated anchors are compared by the hash of their whole content.  Where one
   equals an earlier one, all of it is a repetition.
3. The first of each different stretch goes, with its bytes, to the shard of its anchor.  There,
   suffixes are ranked by their first 8 bytes, then 16, 32, 64 and 100, each time from the ranks
   before; equal ranks at 100 bytes are equal strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.hashing import hash_spans, text_slices
from tagloom.llm.text import saved

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM
FILTER_BITS = 26


def _running(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


class Stretches(NamedTuple):
    """Stretches of a slice of texts: neighbouring strings of ``LENGTH`` bytes with one anchor."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


def anchored_stretches(data: np.ndarray, bounds: np.ndarray) -> Stretches:
    """Cut texts into stretches, each string of ``LENGTH`` bytes lying in exactly one.

    ``start`` and ``end`` count from the start of the slice; ``uses`` is how often the anchor
    stands in the stretch, more than once where a text repeats itself.
    """
    strings = len(data) - LENGTH + 1
    if strings < 1:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none)
    at = np.arange(strings + REACH)
    hashes = hash_spans(data, at, at + GRAM, fold=False)
    smallest = _running(hashes, REACH + 1, np.minimum)
    new = np.ones(len(data) + 1, bool)
    new[1:strings] = smallest[1:] != smallest[:-1]
    new[bounds] = True
    new[np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])] = True
    edges = np.flatnonzero(new[:strings + 1])
    start, end = edges[:-1], edges[1:] + LENGTH - 1
    text = np.searchsorted(bounds, start, "right") - 1
    whole = end <= bounds[text + 1]
    text, start, end = text[whole], start[whole], end[whole]
    anchor = smallest[start]

    beyond = np.zeros(REACH, np.uint64)
    places = np.flatnonzero(_running(np.concatenate([beyond, smallest, beyond]), REACH + 1, np.maximum) == hashes)
    known, number = np.unique(hashes[places], return_inverse=True)
    sorted_places = np.sort(number * len(data) + places)
    base = np.searchsorted(known, anchor) * len(data)
    uses = np.searchsorted(sorted_places, base + end - GRAM, "right") - np.searchsorted(sorted_places, base + start)
    return Stretches(text, start, end, anchor, uses)


def repeated_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``LENGTH`` bytes: the text each is in, its place there, and its rank."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    rank = np.zeros(len(data) - 8, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | data[k:len(data) - 8 + k]
    rank = np.unique(rank, return_inverse=True)[1]
    for step in (8, 16, 32, LENGTH - 64):
        rank = np.unique(rank[:-step] * len(data) + rank[step:], return_inverse=True)[1]
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, place, rank[begins[text] + place]


def _later_strings(table: pa.Table) -> pa.Table:
    """Spans of the strings that also start earlier among the stretches of one shard."""
    ids, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    text, place, rank = repeated_strings(table.column("stretch").to_pylist())
    doc, start = ids[text], starts[text] + place
    order = np.lexsort((start, doc, rank))
    rank, doc, start = rank[order], doc[order], start[order]
    head = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]])[:len(rank)])
    of = np.repeat(head, np.diff(np.append(head, len(rank))))
    later = (doc != doc[of]) | (start != start[of])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])[:len(doc)]
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, np.int64)
    return pa.table({"doc_id": pa.array(doc[new], pa.int64()), "start": pa.array(start[new], pa.int64()),
                     "end": pa.array(start[last] + LENGTH, pa.int64())})


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shard_rows: int = 20_000) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, n_removed, n_spans, kept`` (bytes).

    A byte goes when it lies in a string of 100 bytes that also starts earlier: in a text with a
    smaller id, or higher up in the same one.  Null and short texts lose nothing.  Ids must be
    unique whole numbers; rows without one are left as they are.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = texts.where("doc_id is not null and octet_length(text) >= 100")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column("text")):
                found = anchored_stretches(data, bounds)
                yield pa.RecordBatch.from_arrays([pa.array(found.anchor.view(np.int64)), pa.array(found.uses)], ["anchor", "uses"])

    repeated = known.mapInArrow(find, "anchor bigint, uses bigint").groupBy("anchor").agg(F.sum("uses").alias("n")).where("n > 1")
    bit = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    # Repeated anchors are marked in a table of fixed size, eight megabytes; a wrongly marked one does no harm.
    cells = repeated.select(F.shiftright(bit, 6).cast("int").alias("cell"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bit")).groupBy("cell").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    marked = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    marked[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marked.view(np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, bounds in text_slices(batch.column("text")):
                text, start, end, anchor, uses = anchored_stretches(data, bounds)
                low = anchor & np.uint64((1 << FILTER_BITS) - 1)
                keep = (shared.value[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
                text, start, end, anchor, uses = text[keep], start[keep], end[keep], anchor[keep], uses[keep]
                content = hash_spans(data, start, end, fold=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[row + text]),
                     pa.array(start - bounds[text]), pa.array(end - bounds[text]), pa.array(uses > 1)],
                    ["anchor", "content", "doc_id", "start", "end", "loops"])

    stretches = saved(known.mapInArrow(
        cut, "anchor bigint, content bigint, doc_id bigint, start bigint, end bigint, loops boolean"), "stretches")
    place = F.struct("doc_id", "start", "end")
    groups = saved(stretches.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.max("loops").alias("loops")), "stretch-groups")
    copied = (stretches.join(groups.where("first < last").select("anchor", "content", "first"), ["anchor", "content"])
              .where(place > F.col("first")).select("doc_id", "start", "end"))
    varied = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
    compared = saved(groups.join(varied, "anchor", "left_semi").select("anchor", "first.*"), "varied-stretches")
    shards = compared.count() // shard_rows + 1
    wanted = compared.groupBy("doc_id").agg(F.collect_list(
        F.struct(F.pmod("anchor", F.lit(shards)).alias("shard"), "start", "end")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted"))):
                data, places = text.as_py().encode(), wanted.values
                start, end = places.field("start"), places.field("end")
                yield pa.RecordBatch.from_arrays(
                    [places.field("shard"), pa.repeat(doc, len(places)), start,
                     pa.array([data[a:b] for a, b in zip(start.to_pylist(), end.to_pylist())], pa.binary())],
                    ["shard", "doc_id", "start", "stretch"])

    later = (known.join(wanted, "doc_id").mapInArrow(read, "shard bigint, doc_id bigint, start bigint, stretch binary")
             .groupBy("shard").applyInArrow(_later_strings, "doc_id bigint, start bigint, end bigint"))
    spans = saved(copied.unionByName(later).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, done, runs = (text or "").encode(), [], 0, 0
                reached = -1
                for span in spans or []:
                    if span["start"] > reached:
                        runs += 1
                        kept.append(data[done:span["start"]])
                    reached = done = max(reached, span["end"])
                kept.append(data[done:])
                rest = b"".join(kept)
                rows.append((len(data), len(data) - len(rest), runs, rest))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
