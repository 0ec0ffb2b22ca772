"""Vector columns: which rows hold usable vectors, and their Arrow lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; missing components at the end are 0."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    out = np.zeros((len(lists), width))
    out[np.arange(width) < pc.list_value_length(lists).to_numpy(zero_copy_only=False)[:, None]] = pc.list_flatten(lists)
    return out
