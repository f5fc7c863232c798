"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_for_udf(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows when the scan yields fewer tasks than cores.

    Tokenizing is far costlier per byte than a shuffle, so a small input read
    as one or two splits is spread over all cores. A large input already has
    many byte-balanced splits and is left alone: no shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def partition_by_id(df: DataFrame, n: int = 500, key: str = "article_id") -> DataFrame:
    """Hash-partition rows ``n`` ways by id so all rows of an id share a partition."""
    return df.repartition(n, key)


# A key with at least this many rows on the left is spread over SALT_WAYS tasks.
HOT_ROWS = 100_000
SALT_WAYS = 64
# A hot key holds at least this share of all rows too, so there are at most as many as its inverse.
HOT_SHARE = 1 / 10_000


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int = HOT_ROWS, counts: DataFrame | None = None) -> DataFrame:
    """Keys holding at least ``hot_rows`` rows and a 10,000th of all.

    So at most 10,000 keys are hot, a list that may be broadcast.

    ``counts`` may give precomputed per-key row counts in a column ``_n``.
    """
    if counts is None:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where((F.col("_n") >= hot_rows) & (F.col("_n") >= total * HOT_SHARE)).select(*keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    hot_rows: int = HOT_ROWS,
    ways: int = SALT_WAYS,
) -> DataFrame:
    """Equi-join that spreads hot keys of ``left`` over ``ways`` tasks.

    Rows of a hot key on the left get one salt each (by row number); rows of
    that key on the right are copied once per salt, so every left row still
    meets every matching right row exactly once. Exact for inner, left, semi
    and anti joins. The hot-key list is bounded and broadcast.
    """
    hot = hot_keys(left, keys, hot_rows) if hot is None else hot
    flagged = hot.select(*keys, F.lit(True).alias("_hot"))
    salted_left = (
        left.join(F.broadcast(flagged), keys, "left")
        .withColumn(
            "_salt", F.when(F.col("_hot"), F.pmod(F.monotonically_increasing_id(), F.lit(ways))).otherwise(F.lit(0))
        )
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))
    salted_right = (
        right.join(F.broadcast(flagged), keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    )
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")
