"""Words and shingles of Arrow text columns as arrays of 64-bit hashes (runs inside tasks).

Texts are hashed from their UTF-8 bytes in a few array operations per batch, without making a
Python object per word.  Batches are cut into slices of whole texts of about two megabytes, so
memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2 ** 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of a slice of texts: where they lie in ``data``, their hashes, and each text's first one."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to ``length``."""
    if not _powers or len(_powers[0]) <= length:
        inverse = pow(_BASE, -1, 2 ** 64)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(
            np.full(max(length, SLICE_BYTES) + 1, base, np.uint64))]) for base in (_BASE, inverse)]
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of each stretch ``data[start:end]``, with ASCII letters lower-cased if ``fold``."""
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data] if fold else data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: number of the first row, UTF-8 bytes, and text bounds in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of each text's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The words of every text, slice by slice."""
    for row, data, bounds in text_slices(texts):
        starts, ends, first = word_spans(data, bounds)
        yield Words(row, data, starts, ends, hash_spans(data, starts, ends), first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbours."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + hashes[k:n + k]
    return mixed(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of ``size`` words of each text; a shorter text is one shingle."""
    for part in hashed_words(texts):
        joined = windows(part.hashes, size)
        for a, b in zip(part.first[:-1], part.first[1:]):
            yield np.unique(joined[a:b - size + 1] if b - a >= size else windows(part.hashes[a:b], max(1, b - a)))
