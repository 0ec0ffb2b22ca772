"""Quality classification from trusted good documents and unlabelled text.

Only good examples are trusted; everything else is unlabelled and holds good and bad documents
alike.  A logistic model is fitted to the non-negative risk of that setting: the loss of calling
good examples bad is weighed by the share of good documents, and the loss on unlabelled text is
corrected for the good documents in it, but never below zero, which keeps the model from
overfitting the examples.

The share of good documents is itself estimated without bad examples.  A first model tells good examples
from unlabelled text.  Above any score, the part of the unlabelled text found there can't be less than
that share of the part of the good examples found there, so the smallest quotient bounds the share.

The model reads counts of characters and words of the whole text.  It is fitted on the driver to
at most ``max_examples`` good and as many unlabelled rows, chosen by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.hashing import hash_spans, text_slices, windows, word_spans
from tagloom.llm.text import saved

CHARACTERS = {"capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "stops": ".,;:",
              "shouts": "!?", "symbols": "#*$%&|<>@^~=+_\\/{}[]", "lines": "\n"}
FEATURES = [*CHARACTERS, "few_words", "long_words", "short_words", "repeated_words", "repeated_windows", "bias"]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """One row of features per text: logarithms of shares, so that rare and frequent signs both tell."""
    tables = [np.isin(np.arange(256), list(chars.encode())) for chars in CHARACTERS.values()]
    for _, data, bounds in text_slices(texts):
        starts, ends, first = word_spans(data, bounds)
        hashes = hash_spans(data, starts, ends)
        pairs = windows(hashes, 2)
        sums = [np.concatenate([[0], np.cumsum(table[data])]) for table in tables]
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            low, high, n = bounds[k], bounds[k + 1], max(b - a, 1)
            letters = (ends[a:b] - starts[a:b]).sum() / n if b > a else 0.0
            shares = [(s[high] - s[low]) / n for s in sums]
            shares += [10 / n, max(letters - 6, 0) / 6, max(5 - letters, 0) / 5, 1 - len(np.unique(hashes[a:b])) / n,
                       1 - len(np.unique(pairs[a:max(b - 1, a)])) / max(n - 1, 1)]
            yield np.append(np.log(np.array(shares) + 0.02), 1.0)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative risk (logistic loss, Adam steps on all rows)."""
    weights, mean, spread = np.zeros(good.shape[1]), np.zeros(good.shape[1]), np.zeros(good.shape[1])
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, steps + 1):
        p_good, p_any = chance(good), chance(unlabelled)
        called_bad = -((1 - p_good)[:, None] * good).mean(0) * prior
        as_bad = (p_any[:, None] * unlabelled).mean(0) - prior * (p_good[:, None] * good).mean(0)
        loss = -np.log1p(-p_any + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
        slope = (called_bad + as_bad if loss >= 0 else -as_bad) + decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights = weights - rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good rows among the unlabelled ones (best bin over the scores of a first model).

    The model is fitted to one half of the rows and the quotient is sought on the other, with an
    allowance for chance in both parts; then the halves change places.
    """
    shares = []
    for half in (0, 1):
        weights = fit(good[half::2], unlabelled[half::2], 0.5)
        high, scores = np.sort(good[1 - half::2] @ weights), np.sort(unlabelled[1 - half::2] @ weights)
        if not len(high) or not len(scores):
            continue
        above_good = 1 - np.arange(len(high)) / len(high)
        above_any = 1 - np.searchsorted(scores, high) / len(scores)
        chance = np.sqrt(np.log(40) / 2) * (len(high) ** -0.5 + len(scores) ** -0.5)
        best = np.argmin((above_any + chance) / above_good)
        shares.append(above_any[best] / above_good[best])
    return float(np.clip(np.mean(shares or [0.5]), 0.01, 0.99))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_examples: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (chance that a document is good) and ``predicted`` for every document.

    ``labels`` has ``doc_id, quality``.  A fifth of the documents is ``held_out``: those whose
    CRC-32 of the id (as text) divides by five.  Neither their labels nor their texts are
    learned from.  Of the other labels only those of good documents (1) are used.  Null and empty
    texts get a score like any other text.  Without a good example every score is 0.5.  A row per
    input row; an empty table gives none.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    described = saved(source.mapInArrow(describe, f"doc_id {id_type}, features array<double>"), "text-features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = described.where(~held_out)
    trusted = labels.select("doc_id").where(~held_out & (F.col("quality") == 1))

    def examples(rows: DataFrame) -> np.ndarray:
        # A bound on the hash leaves little more than max_examples rows to sort.
        share = 1.1 * max_examples / max(rows.count(), 1)
        if share < 1:
            rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).select("features").collect()
        return np.array([r.features for r in chosen], float).reshape(-1, len(FEATURES))

    good = examples(known.join(trusted, "doc_id", "left_semi"))
    if not len(good):
        return described.select("doc_id", held_out.alias("held_out"), F.lit(0.5).alias("score"),
                                F.lit(int(threshold <= 0.5)).alias("predicted"))
    unlabelled = examples(known)
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    centre[-1], scale[-1] = 0.0, 1.0
    good, unlabelled = (good - centre) / scale, (unlabelled - centre) / scale
    weights = fit(good, unlabelled, good_share(good, unlabelled)) / scale
    offset = float(-(weights * centre).sum())
    total: Column = F.aggregate(F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w),
                                F.lit(offset), lambda a, x: a + x)
    return (described.select("doc_id", held_out.alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
