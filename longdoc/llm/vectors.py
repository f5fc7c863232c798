"""Columns of number lists as NumPy matrices, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, has components and all of them are finite numbers."""
    unsound = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~unsound, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length without nulls as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(matrix).reshape(-1)))


def totals(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Add up an array of ``size`` numbers over all rows of a table.

    ``partial`` gives the array for some rows. Each task adds up its own first,
    so what is shuffled, and what reaches the driver, depends on ``size`` alone.
    ``kind`` is ``long`` for exact sums or ``double``.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if len(batch):
                part = partial(batch).reshape(1, -1)
                own = part if own is None else own + part
        if own is not None:
            yield pa.RecordBatch.from_arrays([as_lists(own)], names=["part"])

    parts = rows.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, dtype=np.int64 if kind == "long" else np.float64)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out
