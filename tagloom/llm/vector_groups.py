"""Near-duplicate vectors of one label, found by counting collisions on many projections.

Every vector is projected on thousands of random lines and keeps those on which it lies farthest out,
where few others are.  On each line vectors are sorted, and two collide when one lies in the window
around the other.  Similar vectors collide on several lines, others hardly ever on two; pairs with
enough collisions are compared exactly.  How many are enough is measured on random pairs of the
smallest similarity to be found.

Vectors so near to a common centre that every two of them must be linked form a ball.  A ball is
compared as one vector with a radius, and opened only for partners at its edge, so a group of copies
costs its members, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import saved
from tagloom.llm.vectors import is_finite, matrix
from tagloom.operators.graph import components

LINES, KEPT = 4096, 12
WINDOW = 1.0  # in standard deviations of a random unit vector's projections
RECALL = 0.95  # for pairs half as far apart again as the links, which balls may hide
SLICE = 2048


@lru_cache(1)
def _lines(width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).standard_normal((width, LINES))


def outermost(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines on which each unit vector lies farthest out, farthest first, and how far; their other ends are numbered on."""
    lines, values = [np.zeros((0, KEPT), np.int64)], [np.zeros((0, KEPT))]
    for first in range(0, len(points), SLICE):
        ends = points[first:first + SLICE] @ _lines(points.shape[1])
        ends = np.concatenate([ends, -ends], axis=1)
        top = np.argpartition(-ends, KEPT, axis=1)[:, :KEPT]
        far = np.take_along_axis(ends, top, 1)
        order = np.argsort(-far, axis=1, kind="stable")
        lines.append(np.take_along_axis(top, order, 1))
        values.append(np.take_along_axis(far, order, 1))
    return np.concatenate(lines), np.concatenate(values)


def _common(lines_a, values_a, lines_b, values_b) -> np.ndarray:
    """Which kept lines of two vectors (row by row) are the same one with both in a window."""
    return (lines_a[:, :, None] == lines_b[:, None]) & (np.abs(values_a[:, :, None] - values_b[:, None]) <= WINDOW)


def enough_collisions(width: int, angle: float, pairs: int = 1000) -> int:
    """The highest count that ``RECALL`` of random pairs at an angle reach, 1 at least."""
    a, b = np.random.Generator(np.random.PCG64(8)).standard_normal((2, pairs, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    counts = _common(*outermost(a), *outermost(np.cos(angle) * a + np.sin(angle) * b)).sum((1, 2))
    return max(1, int(np.quantile(counts, 1 - RECALL, method="lower")))


def colliding_pairs(table: pa.Table, enough: int) -> pa.Table:
    """Pairs of nodes with enough collisions, each from the first line on which it collides."""
    node, label, line = (table.column(c).to_numpy() for c in ("node", "label", "line"))
    lines, values = matrix(table.column("lines"), KEPT), matrix(table.column("values"), KEPT)
    value = values[lines == line[:, None]]
    order = np.lexsort([node, value, line, label])
    node, label, line, value, lines, values = (x[order] for x in (node, label, line, value, lines, values))
    found = [np.zeros((0, 2), np.int64)]
    for step in range(1, len(node)):
        near = np.flatnonzero((label[step:] == label[:-step]) & (line[step:] == line[:-step]) & (value[step:] - value[:-step] <= WINDOW))
        if not len(near):
            break
        for first in range(0, len(near), 65_536):
            a = near[first:first + 65_536]
            b = a + step
            common = _common(lines[a], values[a], lines[b], values[b])
            here = np.where(common.any(2), lines[a], np.inf).min(1) == line[a]
            a = a[here & (common.sum((1, 2)) >= enough)]
            found.append(np.column_stack([node[a], node[a + step]]))
    pairs = np.concatenate(found)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _cosine(a: str, b: str) -> Column:
    """Inner product of two unit vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", label_col: str = "label",
                 vector_col: str = "embedding", bucket_rows: int = 200_000) -> DataFrame:
    """Links and group of every vector among those of its label with a cosine of ``min_cosine`` or more.

    Returns a row per input row: ``vec_id, n_links`` (other rows linked to it), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (it has that id).  No pair below ``min_cosine`` is
    linked.  Rows whose label, id or vector is null, and vectors that are zero or hold a null or infinite
    component, link with nothing.  Rows that share an id are separate rows.  Components that a shorter
    vector lacks count as 0.  Extra columns don't matter.  An empty table gives no rows.
    """
    alpha = float(np.arccos(min_cosine))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("vec_id"),
                                F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
                 .withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 2)

    def as_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), width)
            points /= np.abs(points).max(1, keepdims=True)  # so that squares can't overflow
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            units = pa.array(list(points), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "vec_id", "label")), units,
                                              pa.array(outermost(points)[0][:, 0])], ["row", "vec_id", "label", "unit", "cell"])

    units = saved(rows.where("vector is not null").mapInArrow(
        as_unit, "row bigint, vec_id bigint, label bigint, unit array<double>, cell bigint"), "unit-vectors")

    # Balls: members within half the angle of their cell's centre, so all of them are linked.
    centres = saved(units.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"), (-1 - F.min("row")).alias("ball"),
                                                       Summarizer.mean(array_to_vector("unit")).alias("mean"))
                    .where("n > 1").select("label", "cell", "ball", vector_to_array("mean").alias("mean"))
                    .withColumn("length", F.sqrt(_cosine("mean", "mean"))).where("length > 0.5")
                    .select("label", "cell", "ball", F.transform("mean", lambda x: x / F.col("length")).alias("centre")), "centres")
    angle = F.when(F.col("ball").isNotNull(), _angle(_cosine("unit", "centre")))
    placed = saved(units.join(centres, ["label", "cell"], "left").withColumn("angle", angle)
                   .withColumn("inside", F.coalesce(F.col("angle") < alpha / 2 - 1e-9, F.lit(False)))
                   .select("row", "vec_id", "label", "unit", F.when(F.col("inside"), F.col("ball")).otherwise(F.col("row")).alias("node"),
                           F.when(F.col("inside"), F.col("angle")).otherwise(0.0).alias("radius"),
                           F.when(F.col("inside"), F.col("centre")).otherwise(F.col("unit")).alias("centre")), "placed-vectors")
    nodes = saved(placed.groupBy("node").agg(F.first("label").alias("label"), F.first("centre").alias("centre"), F.max("radius").alias("radius"),
                                             F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first_id")), "vector-nodes")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, values = outermost(matrix(batch.column("centre"), width))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label"), pa.array(list(lines), pa.list_(pa.int64())),
                                              pa.array(list(values), pa.list_(pa.float64()))], ["node", "label", "lines", "values"])

    enough = enough_collisions(width, 1.5 * alpha)
    buckets = max(-(-nodes.count() * KEPT // bucket_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    sorted_lines = (nodes.mapInArrow(project, "node bigint, label bigint, lines array<bigint>, values array<double>")
                    .select("*", F.explode("lines").alias("line")).withColumn("bucket", F.pmod(F.xxhash64("label", "line"), F.lit(buckets))))
    pairs = sorted_lines.groupBy("bucket").applyInArrow(lambda table: colliding_pairs(table, enough), "a bigint, b bigint")

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select(F.col("node").alias(name), F.col("entity").alias(f"{name}_entity"), F.col("point").alias(f"{name}_point"),
                            F.col("radius").alias(f"{name}_radius"), F.col("n").alias(f"{name}_n"))

    whole = nodes.select("node", F.col("node").alias("entity"), F.col("centre").alias("point"), "radius", "n")
    members = placed.select("node", F.col("row").alias("entity"), F.col("unit").alias("point"), F.lit(0.0).alias("radius"),
                            F.lit(1).cast("bigint").alias("n"))
    cosine, reach = _cosine("a_point", "b_point"), F.col("a_radius") + F.col("b_radius")
    apart = _angle(F.col("cosine"))
    linked = F.when(reach == 0, F.col("cosine") >= min_cosine).when(apart + reach < alpha - 1e-9, True).when(apart - reach > alpha + 1e-9, False)
    links, open_ = [], pairs.join(side("a", whole), "a").join(side("b", whole), "b")
    for opened in ("a", "b", None):
        judged = saved(open_.withColumn("cosine", cosine).withColumn("linked", linked).where("linked is null or linked"), "vector-pairs")
        links.append(judged.where("linked").select("a", "b", "a_entity", "b_entity", "a_n", "b_n"))
        if opened:
            rest = judged.where("linked is null").select(*[c for c in judged.columns if not c.startswith(f"{opened}_") and c not in ("cosine", "linked")])
            open_ = rest.join(side(opened, members), opened)
    found = links[0].unionByName(links[1]).unionByName(links[2])
    counts = saved(found.select(F.explode(F.array(F.struct(F.col("a_entity").alias("entity"), F.col("b_n").alias("n")),
                                                  F.struct(F.col("b_entity").alias("entity"), F.col("a_n").alias("n")))).alias("link"))
                   .groupBy("link.entity").agg(F.sum("link.n").alias("n_links")), "vector-links")

    hubs = found.select(F.col("a").alias("hub"), F.explode(F.array("a", "b")).alias("node"))
    grouped = components(hubs.select("node"), hubs)
    first = grouped.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_nodes = saved(nodes.join(grouped.join(first, "component"), "node", "left").join(
        counts.select(F.col("entity").alias("node"), "n_links"), "node", "left")
        .select("node", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("node_links")), "vector-groups")
    of_members = counts.select(F.col("entity").alias("row"), "n_links")
    result = (placed.select("row", "node").join(of_nodes, "node").join(of_members, "row", "left")
              .select("row", "component_id", (F.col("node_links") + F.when(F.col("node") < 0, F.coalesce("n_links", F.lit(0))).otherwise(0)).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("row", "vec_id").join(result, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
