"""Gapless positions within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, group: str, order: list[Column], rank: str, coarse: Column | None = None) -> DataFrame:
    """Add ``rank``: each row's position from 0 within its ``group``.

    Rows are ordered by ``coarse`` (a whole number with few distinct values),
    then by a hash of ``order``, then by ``order``. No task ranks a whole
    group: the hash deals each group into cells, cells are ranked on their own
    and shifted by the rows in the cells before them. The number of cells grows
    with the square root of the table, so that both the cells and the list of
    cells stay small. Only functions of the data decide, so reruns agree.
    """
    cells = max(1, math.isqrt(df.count()) // 16)
    coarse = F.lit(0) if coarse is None else coarse
    df = df.withColumns({"_coarse": coarse.cast("long"), "_cell": F.pmod(F.xxhash64(*order), F.lit(cells))})
    cell = [group, "_coarse", "_cell"]
    before = Window.partitionBy(group).orderBy("_coarse", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        df.groupBy(*cell).agg(F.count("*").alias("_rows")).withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*cell).orderBy(*order)) - 1
    return (
        df.withColumn("_within", within)
        .join(shifts, cell)
        .withColumn(rank, (F.col("_within") + F.col("_shift")).cast("long"))
        .drop("_coarse", "_cell", "_within", "_shift")
    )
