"""Days on which a tag's everyday use settled at a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-9


def best_periods(series: np.ndarray, least_days: int) -> list[list[tuple[int, int]]]:
    """For each row of daily counts, its cheapest split into periods, as (first day, day after the last).

    A period costs the squared distances from its mean; every one after the first adds twice the row's
    mean (1 at least) times the log of the number of days.  Of equally cheap splits the one with fewer
    periods wins, then the one whose first period is longer, then its second, and so on.
    """
    rows, days = series.shape
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(x, axis=1)], axis=1) for x in (series, series ** 2))
    penalty = 2 * np.maximum(series.mean(1), 1) * np.log(days)
    # Cheapest split of the days from each one on, found from the last day back.
    cost, count = np.zeros((rows, days + 1)), np.zeros((rows, days + 1), int)
    following = np.full((rows, days + 1), days)
    for first in [*range(days - least_days, least_days - 1, -1), 0]:
        cost[:, first] = np.inf
        for end in [days, *range(days - least_days, first + least_days - 1, -1)]:
            total, n = sums[:, end] - sums[:, first], end - first
            whole = ((squares[:, end] - squares[:, first]) * n - total ** 2) / n + (cost[:, end] + penalty if end < days else 0)
            periods = count[:, end] + 1
            same = np.isclose(whole, cost[:, first], rtol=SAME, atol=0)
            better = np.where(same, periods < count[:, first], whole < cost[:, first])
            cost[better, first], count[better, first], following[better, first] = whole[better], periods[better], end
    out = []
    for row in following:
        splits, first = [], 0
        while first < days:
            splits.append((first, int(row[first])))
            first = int(row[first])
        out.append(splits)
    return out


def level_shifts(daily: DataFrame, least_days: int = 7) -> DataFrame:
    """Periods of steady use of every tag, from counts per ``day`` and ``hashtag``.

    A tag's series covers every day from the first to the last of the whole table, 0 where it has no row.
    Periods have at least ``least_days`` days; a shorter table gives one period per tag.  Returns
    ``hashtag, first_day, last_day, mean_n``.
    """
    daily = daily.where("hashtag is not null and day is not null")
    start, end = daily.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    days = 0 if start is None else end - start + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = np.zeros((len(batch), days))
            use = pc.list_flatten(batch.column("use"))
            series[pc.list_parent_indices(batch.column("use")), pc.struct_field(use, "at")] = pc.struct_field(use, "n")
            rows = [(row, a, b) for row, periods in enumerate(best_periods(series, least_days)) for a, b in periods]
            yield pa.RecordBatch.from_arrays(
                [batch.column("hashtag").take(pa.array([r[0] for r in rows], pa.int64())),
                 *(pa.array([start + r[k] - (k == 2) for r in rows], pa.int32()).cast(pa.date32()) for k in (1, 2)),
                 pa.array([series[row, a:b].mean() for row, a, b in rows], pa.float64())], ["hashtag", "first_day", "last_day", "mean_n"])

    use = F.struct((F.unix_date("day") - (start or 0)).alias("at"), F.col("n").cast("double").alias("n"))
    return daily.groupBy("hashtag").agg(F.collect_list(use).alias("use")).mapInArrow(
        split, "hashtag string, first_day date, last_day date, mean_n double")
