"""Hard negatives: rows of another label that score nearly as high as an anchor's best positives.

Rows are found with an inverted multi-index.  Vectors are cut into two halves, each half has its own
codebook, and a row lies in the cell of its two nearest codewords.  A codeword's inner product with
half of the anchor, plus what the half's farthest member can add, bounds the half-score of its
members; the sum of two such bounds holds for a cell.  A heap over the two sorted lists of bounds
visits the cells from the highest sum down and stops once no unvisited cell can change a result, so
results are exact.

Rows are dealt to shards by a hash of their id, so that no group of similar vectors gathers in one
task, and anchors to blocks; each task searches one shard for one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.text import saved
from tagloom.llm.vectors import is_finite, matrix

CHUNK = 4096


def fit_codebook(points: np.ndarray, codewords: int, steps: int = 10) -> np.ndarray:
    """Centres of ``points``, by k-means from evenly spaced points in order of length."""
    start = np.argsort((points ** 2).sum(1), kind="stable")
    book = points[start[np.linspace(0, len(points) - 1, codewords).astype(int)]]
    for _ in range(steps):
        code = nearest(points, book)
        for k in np.unique(code):
            book[k] = points[code == k].mean(0)
    return book


def nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Number of the nearest codeword of each point."""
    return np.argmin((book ** 2).sum(1) - 2 * points @ book.T, axis=1)


class MultiIndex:
    """Points in the cells of two half-space codebooks."""

    def __init__(self, points: np.ndarray, books: list[np.ndarray]):
        halves = np.split(points, [books[0].shape[1]], axis=1)
        codes = [nearest(half, book) for half, book in zip(halves, books)]
        self.books, self.radii = books, []
        for half, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)  # codewords without members bound nothing
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.points = points[self.order]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The cells with rows, highest bound first, as (bound, first place, end)."""
        bounds, ranked = [], []
        for half, book, radius in zip(np.split(query, [self.books[0].shape[1]]), self.books, self.radii):
            bound = np.where(radius < 0, -np.inf, book @ half + np.sqrt(half @ half) * np.maximum(radius, 0))
            ranked.append(np.argsort(-bound, kind="stable")[:int((radius >= 0).sum())])
            bounds.append(bound[ranked[-1]].tolist())
        first, second = bounds
        slack = 1e-9 * (1 + abs(first[0]) + abs(second[0]))  # for rounding
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = ranked[0][i] * len(self.books[1]) + ranked[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield slack - bound, self.starts[cell], self.starts[cell + 1]

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows with their scores, best cells first, and the highest score any later row can have."""
        waiting, n = [], 0
        for bound, a, b in chain(self.cells(query), [(-np.inf, 0, 0)]):
            if n >= CHUNK or n and bound == -np.inf:
                places = np.concatenate(waiting)
                yield self.order[places], self.points[places] @ query, bound
                waiting, n = [], 0
            waiting.append(np.arange(a, b))
            n += b - a


def best_in_windows(index: MultiIndex, query: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
                    windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, the first ``k`` allowed rows in it as (id, score): high scores, then small ids first."""
    found_ids, found = np.zeros(0, np.int64), np.zeros(0)
    lowest = min(low for low, _ in windows)
    for rows, scores, bound in index.visit(query):
        use = allowed[rows] & (scores >= lowest)
        found_ids, found = np.concatenate([found_ids, ids[rows[use]]]), np.concatenate([found, scores[use]])
        if all(bound < low or ((found > bound) & (found >= low) & (found <= high)).sum() >= k for low, high in windows):
            break
    order = np.lexsort([found_ids, -found])
    found_ids, found = found_ids[order], found[order]
    inside = [np.flatnonzero((found >= low) & (found <= high))[:k] for low, high in windows]
    return [[(int(found_ids[i]), int(found[i])) for i in hits] for hits in inside]


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
         codewords: int = 16, sample_rows: int = 10_000, shard_rows: int = 250_000, anchor_rows: int = 100_000) -> DataFrame:
    """The hardest negatives of every anchor for each of its best positives.

    Components count as ``floor(scale * x)`` and a row's score is its inner product with the anchor,
    so scores are whole numbers (below 2^53) and reruns agree.  Positives are the anchor's first
    ``positives`` other rows of its label; negatives are, for each positive, the first ``negatives``
    rows of other labels that score between ``least_percent`` percent of the positive's score and that
    score.  Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows with a
    null id or label, a null vector, or a null or infinite component take no part; components that a
    shorter vector lacks count as 0.  Rows sharing an id are one: the one with the smallest label, then
    vector.  Extra columns don't matter.  An empty table gives no rows.

    Codebooks are fitted on at most ``sample_rows`` rows; they decide only how soon a search may stop.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col)))
    row = F.struct(F.col(label_col).cast("bigint").alias("label"),
                   F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
                   F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = saved(usable.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"),
                 "negatives-rows")
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)

    # About twice the sample passes the hash bound, so the driver gets a bounded number of rows.
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, 2 * sample_rows / max(n, 1)) * (1 << 30))
    sample = matrix(rows.where(chosen).limit(sample_rows).select("vector").toArrow().column("vector"), width)
    if not len(sample):
        sample = np.zeros((1, width))
    books = [fit_codebook(half, codewords) for half in np.split(sample, [width // 2], axis=1)]

    shards = max(-(-n // shard_rows), spark.sparkContext.defaultParallelism)
    blocks = max(-(-n_anchors // anchor_rows), 1)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                         every(blocks).alias("block")).groupBy("shard", "block")

    def search(queries: DataFrame, find, schema: str) -> DataFrame:
        """``find(index, ids, labels, query row, query vector)`` for every query in every shard."""
        def run(table: pa.Table, asked: pa.Table) -> pa.Table:
            out = []
            if len(table) and len(asked):
                ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
                index = MultiIndex(matrix(table.column("vector"), width), books)
                points = matrix(asked.column("vector"), width)
                for query, point in zip(asked.drop_columns("vector").to_pylist(), points):
                    out += find(index, ids, labels, query, point)
            return pa.Table.from_pylist(out, schema=found)

        found = pa.schema([(name, {"int": pa.int32()}.get(kind, pa.int64())) for name, kind in
                           (field.split() for field in schema.split(", "))])
        dealt = queries.select("*", every(shards).alias("shard"), F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))
        return stored.cogroup(dealt.groupBy("shard", "block")).applyInArrow(run, schema)

    def find_positives(index, ids, labels, query, point):
        allowed = (labels == query["label"]) & (ids != query["id"])
        hits, = best_in_windows(index, point, ids, allowed, [(-np.inf, np.inf)], positives)
        return [{"id": query["id"], "positive_id": i, "positive_score": s} for i, s in hits]

    def find_negatives(index, ids, labels, query, point):
        windows = [(least_percent * p["positive_score"] / 100, p["positive_score"]) for p in query["positives"]]
        hits = best_in_windows(index, point, ids, labels != query["label"], windows, negatives)
        return [{"anchor_id": query["id"], **p, "negative_id": i, "negative_score": s}
                for p, found in zip(query["positives"], hits) for i, s in found]

    anchors = rows.where("is_anchor").select("id", "label", "vector")
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    best = (search(anchors, find_positives, "id bigint, positive_id bigint, positive_score bigint")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
            .groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = saved(anchors.join(best, "id"), "negatives-anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(asked, find_negatives,
                   "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
