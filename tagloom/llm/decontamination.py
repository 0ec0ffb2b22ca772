"""Finding benchmark questions in documents, also with other numbers and names filled in.

Words are reduced to a template: numbers, units of measure and capitalised names inside a
sentence become typed placeholders, other words lose case and edge punctuation.  A capitalised word
that begins a sentence may be a name or not, so its windows are made both ways.  Equal template
windows join documents with benchmark items, and the values in the placeholders must map
consistently: one value of the item always stands for one value of the document.  An item may
repeat a pattern, and a document may hold an item several times with other values, so this is
asked of each occurrence by itself.

Benchmark windows are also marked in a bit table of fixed size, so that nearly all document
windows are dropped where they are made and only the likely ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.hashing import hash_spans, hashed_words, mixed
from tagloom.llm.text import saved

# Units of measure that count as one placeholder.
UNITS = """mm cm m km in ft yd mi miles mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months
years percent % degrees usd eur dollars euros cents mph kmh w kw v j kj cal kcal""".split()
FILTER_BITS = 24
MIN_PLAIN_WORDS = 2
MAX_CONFLICTS = 0.2

_BYTE = np.arange(256)
_EDGE = ((_BYTE > 32) & (_BYTE < 127)) & ~np.isin(_BYTE, list(b"0123456789%")) & ~(
    (_BYTE >= 65) & (_BYTE <= 90)) & ~((_BYTE >= 97) & (_BYTE <= 122))
_DIGIT, _CAPITAL = (_BYTE >= 48) & (_BYTE <= 57), (_BYTE >= 65) & (_BYTE <= 90)
_SENTENCE_END = np.isin(_BYTE, list(b".!?:"))


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return hash_spans(data, ends - [len(w) for w in words], ends)


_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)


def _readings(word: np.ndarray, either: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` words with each word in ``either`` read as itself and as a name.

    Returns the place and hash of each reading, and which of its words are read as names.
    """
    place = np.arange(max(0, len(word) - size + 1))
    key, named = np.zeros(len(place), np.uint64), np.zeros((len(place), size), bool)
    for k in range(size):
        split = np.flatnonzero(either[place + k])
        read = np.concatenate([word[place + k], np.full(len(split), _NAME)])
        place, key, named = (np.concatenate([x, x[split]]) for x in (place, key, named))
        named[len(place) - len(split):, k] = True
        key = mixed(key + read)
    return place, key, named


def template_windows(texts: pa.Array, size: int, marked: np.ndarray | None = None) -> pa.Table:
    """Template windows of each text: ``row, place, plain, window, slots``, those in ``marked`` if given.

    Places count words from a number that stands for the text, so different texts never lie close.
    ``plain`` tells the reading in which no first word of a sentence is a name, and ``slots`` holds
    hashes of the words behind the placeholders.  Windows with fewer than two
    plain words say too little and are left out.
    """
    units = np.sort(_hash_words(UNITS))
    rows, places, plains, keys, slots = [], [], [], [], []
    for part in hashed_words(texts):
        starts, ends = part.starts.copy(), part.ends.copy()
        for _ in range(4):
            starts += (starts < ends) & _EDGE[part.data[np.minimum(starts, len(part.data) - 1)]]
            ends -= (starts < ends) & _EDGE[part.data[ends - 1]]
        new_sentence = np.ones(len(starts), bool)
        new_sentence[1:] = _SENTENCE_END[part.data[part.ends[:-1] - 1]]
        new_sentence[part.first[:-1][part.first[:-1] < len(starts)]] = True
        used = starts < ends
        row_of = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))[used]
        filled = np.flatnonzero(np.diff(part.first))
        origin = np.zeros(len(part.first) - 1, np.int64)
        origin[filled] = hash_spans(part.data, part.starts[part.first[filled]], part.ends[part.first[filled + 1] - 1],
                                    fold=False) >> np.uint64(2)
        head = part.data[starts[used]]
        raw = hash_spans(part.data, starts[used], ends[used])
        at = np.minimum(np.searchsorted(units, raw), len(units) - 1)
        word = np.where(_DIGIT[head], _NUMBER, np.where(units[at] == raw, _UNIT, np.where(
            _CAPITAL[head] & ~new_sentence[used], _NAME, raw)))
        either = _CAPITAL[head] & (word > _NAME)
        kept, key, named = _readings(word, either, size)
        if not len(key):
            continue
        plain = np.concatenate([[0], np.cumsum(word > _NAME)])
        keep = (row_of[kept] == row_of[kept + size - 1]) & (
            plain[kept + size] - plain[kept] - named.sum(1) >= MIN_PLAIN_WORDS)
        if marked is not None:
            bit = key & np.uint64((1 << FILTER_BITS) - 1)
            keep &= (marked[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        kept, key, named = kept[keep], key[keep], named[keep]
        for i, names in zip(kept, named):
            slots.append(raw[i:i + size][(word[i:i + size] <= _NAME) | names].view(np.int64))
        rows.append(row_of[kept] + part.row)
        places.append(origin[row_of[kept]] + kept - np.searchsorted(row_of, row_of[kept]))
        plains.append(~named.any(1))
        keys.append(key.view(np.int64))
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.table({"row": pa.array(joined(rows), pa.int64()), "place": pa.array(joined(places), pa.int64()),
                     "plain": pa.array(joined(plains).astype(bool)),
                     "window": pa.array(joined(keys), pa.int64()), "slots": pa.array(slots, pa.list_(pa.int64()))})


def _exploded(texts: DataFrame, size: int, marked=None) -> DataFrame:
    """Template windows of a table ``id, text``, as ``id, place, plain, window, slots``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = template_windows(batch.column("text"), size, marked.value if marked else None)
            ids = batch.column("id").take(found.column("row").combine_chunks())
            yield from pa.table([ids, *found.columns[1:]], names=["id", "place", "plain", "window", "slots"]).to_batches()

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, place bigint, plain boolean, "
                                 "window bigint, slots array<bigint>")


def _nearest(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the sorted ``places`` lies nearest to each wanted one."""
    after = np.searchsorted(places, wanted).clip(0, len(places) - 1)
    before = np.maximum(after - 1, 0)
    return np.where(np.abs(wanted - places[before]) <= np.abs(places[after] - wanted), before, after)


def values_agree(item_places: np.ndarray, places: np.ndarray, item_slots: pa.Array, slots: pa.Array) -> tuple[bool, bool]:
    """Whether some occurrence of an item in a document maps its values consistently, and whether to themselves.

    Every distance between a place in the document and its place in the item is tried as an
    occurrence.  It takes each window of the item where the document has it nearest to that
    distance, so words put in or left out in between do no harm.  Where a window matches in several
    readings, the one with the fewest names counts: equal words need none.
    """
    sizes = np.diff(slots.offsets.to_numpy())
    order = np.lexsort((sizes, places, item_places))
    again = (np.diff(item_places[order]) == 0) & (np.diff(places[order]) == 0)
    order = order[np.concatenate([[True], ~again])]
    item_places, places = item_places[order], places[order]
    item_slots, slots = item_slots.take(pa.array(order)), slots.take(pa.array(order))
    sizes = sizes[order]
    pairs, code = np.unique(np.stack([x.flatten().to_numpy() for x in (item_slots, slots)]), axis=1, return_inverse=True)
    value = np.unique(pairs[0], return_inverse=True)[1]
    itself = pairs[0] == pairs[1]
    codes = np.full((len(places), sizes.max()), -1)
    codes[np.arange(sizes.max()) < sizes[:, None]] = code.ravel()

    wanted, first = np.unique(item_places, return_index=True)
    shifts, support = np.unique(places - item_places, return_counts=True)
    shifts = shifts[np.argsort(-support, kind="stable")]
    agree = False
    for some in np.array_split(shifts, len(shifts) // 1024 + 1):
        chosen = np.stack([a + _nearest(places[a:b], place + some)
                           for place, a, b in zip(wanted, first, [*first[1:], len(places)])], 1)
        for occurrence in chosen:
            found = np.unique(codes[occurrence])
            found = found[found >= 0]
            n = np.bincount(value[found])
            if (n > 1).sum() <= MAX_CONFLICTS * (n > 0).sum():
                agree = True
                if (np.bincount(value[found], itself[found])[n > 0] > 0).all():
                    return True, True
    return agree, False


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, min_share: float = 0.8,
               min_windows: int = 9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents holding a benchmark item, as ``doc_id, item_id, n_windows, share, same_values``.

    ``benchmark`` has ``item_id, text``.  A document holds an item when it has ``min_share`` of the
    item's windows of ``size`` words, or at least ``min_windows`` of them (13 words in a row), and
    in some occurrence at most a fifth of the item's slot values map to more than one value.  ``same_values`` tells
    literal copies from re-parameterised ones.  Null and empty texts, and items under ``size``
    words, match nothing; repeated rows count once.
    """
    spark = docs.sparkSession
    items = saved(_exploded(benchmark.select(F.col("item_id").alias("id"), F.col("text").cast("string").alias("text"))
                            .where("text is not null").distinct(), size).withColumnRenamed("id", "item_id"), "item-windows")
    # Other readings of a window count as the plain one.
    plain = items.where("plain").select("item_id", "place", F.col("window").alias("plain_window"))
    items = saved(items.join(plain, ["item_id", "place"]).distinct(), "item-readings")
    totals = items.groupBy("item_id").agg(F.countDistinct("plain_window").alias("item_windows"))
    bit = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    # At most 2 ** 18 rows, whatever the size of the benchmark.
    table = (items.select(F.shiftright(bit, 6).alias("cell"),
                          F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect())
    marked = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for cell, bits in table:
        marked[cell] = bits
    shared = spark.sparkContext.broadcast(marked.view(np.uint64))
    found = _exploded(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), size, shared)
    hits = saved(found.join(items.select("item_id", "window", "plain_window", F.col("place").alias("item_place"),
                                         F.col("slots").alias("item_slots")), "window"), "template-hits")
    likely = (hits.groupBy("id", "item_id").agg(F.countDistinct("plain_window").alias("n_windows"))
              .join(totals, "item_id").withColumn("share", F.col("n_windows") / F.col("item_windows"))
              .where((F.col("share") >= min_share) | (F.col("n_windows") >= min_windows))
              .select(F.col("id").alias("doc_id"), F.col("item_id").alias("item"), "n_windows", "share"))

    def judge(pair: pa.Table) -> pa.Table:
        pair = pair.combine_chunks()
        agree, same = values_agree(pair["item_place"].to_numpy(), pair["place"].to_numpy(),
                                   pair["item_slots"].combine_chunks(), pair["slots"].combine_chunks())
        row = pair.select(["doc_id", "item_id", "n_windows", "share"]).slice(0, int(agree))
        return row.append_column("same_values", pa.array([same] * len(row), pa.bool_()))

    key_types = [hits.schema[c].dataType.simpleString() for c in ("id", "item_id")]
    return (likely.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("item") == F.col("item_id")))
            .select("doc_id", "item_id", "n_windows", "share", "item_place", "place", "item_slots", "slots")
            .groupBy("doc_id", "item_id").applyInArrow(judge, f"doc_id {key_types[0]}, item_id {key_types[1]}, "
                                                              "n_windows bigint, share double, same_values boolean"))
