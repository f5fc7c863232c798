"""Nearest neighbours by sorting vectors along space-filling curves.

Vectors are projected to a few dimensions and sorted along a Hilbert curve,
which keeps most close points close. One curve cuts some neighbourhoods apart,
so several are laid through different projections, each shifted at random. A
query looks at the windows of rows around its own place on every curve; what it
finds there is ranked by the true distance.

How wide the windows have to be depends on the data. A bounded sample of queries
is compared with all rows first, and the narrowest windows that would have held
nearly all of their true neighbours are used. Clustered vectors need little of
the table. Vectors without any structure need most of it, whatever the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longdoc.llm.tables import keep, read

CURVES = 8
PROJECTED = 4
CURVE_BITS = 12
ROWS_PER_BLOCK = 2048
MOST_BLOCKS = 4096
SAMPLED_ROWS = 20_000
SAMPLED_QUERIES = 100
HELD_NEIGHBOURS = 0.96
_QUERIES_PER_TASK = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells, one row of whole numbers below ``2**bits`` each."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for row in x:
            upper = (row >> np.uint64(bit) & one).astype(bool)
            swapped = np.where(upper, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(upper, low, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(len(cells), dtype=np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> np.uint64(bit) & one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros(len(cells), dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << one | (row >> np.uint64(bit) & one)
    return key


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Curves:
    """Projections, shifts and the block boundaries along each curve, fitted on a sample."""

    projections: np.ndarray
    scales: np.ndarray
    shifts: np.ndarray
    bounds: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, blocks: int, seed: int = 3) -> Curves:
        random = np.random.default_rng(seed)
        projections = random.normal(size=(CURVES, sample.shape[1], PROJECTED))
        projections /= np.linalg.norm(projections, axis=1, keepdims=True)
        scales = np.stack([8 * np.maximum((sample @ p).std(axis=0), 1e-12) for p in projections])
        centres = np.stack([(sample @ p).mean(axis=0) for p in projections])
        shifts = 0.5 + random.uniform(-1 / 16, 1 / 16, size=scales.shape) - centres / scales
        curves = cls(projections, scales, shifts, [])
        curves.bounds = [np.sort(k)[np.arange(1, blocks) * len(k) // blocks] for k in curves.keys(sample)]
        return curves

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        side = 1 << CURVE_BITS
        for projection, scale, shift in zip(self.projections, self.scales, self.shifts, strict=True):
            cells = np.clip((vectors @ projection / scale + shift) * side, 0, side - 1)
            yield hilbert_keys(cells.astype(np.uint64), CURVE_BITS)

    def blocks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last block of each vector's key on every curve; a very common key fills several."""
        keys = list(self.keys(vectors))
        return tuple(
            np.stack([np.searchsorted(b, k, side=side) for b, k in zip(self.bounds, keys, strict=True)], axis=1)
            for side in ("left", "right")
        )


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """Rows (query, vector, distance) of the ``k`` nearest to each query, ties to the smaller id."""
    squares = (vectors**2).sum(axis=1)
    step = max(1, (1 << 22) // max(1, len(vectors)))
    for low in range(0, len(queries), step):
        part = queries[low : low + step]
        rough = (part**2).sum(axis=1)[:, None] + squares - 2 * part @ vectors.T
        rough[own[low : low + step, None] == ids] = np.inf
        limit = np.partition(rough, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        # Rounding may swap near ties, so everything about as close is measured exactly.
        slack = 1e-9 * (1 + (part**2).sum(axis=1) + squares.max())
        for q, row in enumerate(rough):
            near = np.flatnonzero((row <= limit[q] + slack[q]) & np.isfinite(row))
            exact = np.sqrt(((vectors[near] - part[q]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            yield np.full(len(best), low + q), near[best], exact[best]


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors of the most common length with finite components that aren't all zero."""
    e = F.col("embedding")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.cast("array<double>").alias("embedding"))
    sound = ~F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(e, lambda x: x != 0)
    vectors = vectors.where("vec_id is not null").where(sound)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (common["n"] if common else 0))


def _half_window(vectors: DataFrame, curves: Curves, ids: np.ndarray, queries: np.ndarray, k: int) -> int:
    """Blocks to either side that hold the asked share of the true neighbours of sample queries."""
    shared = vectors.sparkSession.sparkContext.broadcast((curves, ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves, own, queries = shared.value
        first, last = curves.blocks(queries)
        for batch in batches:
            points, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            if not len(points):
                continue
            found = [np.concatenate(c) for c in zip(*_nearest(queries, points, ids, own, k), strict=True)]
            low, high = curves.blocks(points[found[1]])
            apart = np.maximum(0, np.maximum(low - last[found[0]], first[found[0]] - high)).min(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[2]), pa.array(apart)], names=["q", "d", "apart"])

    near = vectors.mapInArrow(compare, "q long, d double, apart long")
    rank = F.row_number().over(Window.partitionBy("q").orderBy("d", "apart"))
    apart = [r[0] for r in near.withColumn("rank", rank).where(F.col("rank") <= k).select("apart").collect()]
    return int(np.quantile(apart, HELD_NEIGHBOURS, method="higher")) if apart else 0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` to each query row.

    ``is_query`` picks the queries among the rows. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id. The query's own id is never its
    neighbour and rows that share an id count once. Rows without an id, and
    vectors that are null, all zero, not finite or of an uncommon length, take
    no part. Other columns are ignored. Approximate: on average at least nine
    of ten true neighbours are found.
    """
    schema = "query_id long, vec_id long, score double"
    vectors = keep(_usable(vectors), "vectors")
    rows = vectors.count()
    spark = vectors.sparkSession
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = min(MOST_BLOCKS, math.ceil(rows / ROWS_PER_BLOCK))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ROWS).toArrow()
    points, ids = _matrix(sample.column("embedding")), sample.column("vec_id").to_numpy()
    curves = Curves.fit(points, blocks)
    reach = _half_window(vectors, curves, ids[:SAMPLED_QUERIES], points[:SAMPLED_QUERIES], k) if blocks > 1 else 0
    asked = vectors.where(is_query)
    parts = math.ceil(asked.count() * min(1, (2 * reach + 1) / blocks) / _QUERIES_PER_TASK) or 1
    shared = spark.sparkContext.broadcast(curves)

    def place(queries: bool):
        """Copy rows to the blocks they belong to, or as queries to those they look at."""

        def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                ids = batch.column("vec_id").to_numpy()
                first, last = shared.value.blocks(_matrix(batch.column("embedding")))
                for curve in range(CURVES):
                    low, high = first[:, curve], last[:, curve]
                    if queries:
                        low, high = np.maximum(low - reach, 0), np.minimum(high + reach, blocks - 1)
                        n, at_part = high - low + 1, ids % parts
                    else:
                        # Rows of one key that fills several blocks are dealt out among them.
                        low, n, at_part = low + ids % (high - low + 1), np.full(len(ids), parts), None
                    row = np.repeat(np.arange(len(ids)), n)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                    block, part = (low[row] + nth, at_part[row]) if queries else (low[row], nth)
                    group = (curve * blocks + block) * parts + part
                    for at in range(0, len(row), 8192):
                        some = pa.array(row[at : at + 8192])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(group[at : at + 8192]),
                                pa.array(np.full(len(some), queries)),
                                batch.column("vec_id").take(some),
                                batch.column("embedding").take(some),
                            ],
                            names=["group", "query", "vec_id", "embedding"],
                        )

        return copy

    def rank_group(group: pa.Table) -> pa.Table:
        query = group.column("query").to_numpy()
        points, ids = _matrix(group.column("embedding")), group.column("vec_id").to_numpy()
        empty = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if query.any() and not query.all():
            own = ids[query]
            found = [np.concatenate(c) for c in zip(*_nearest(points[query], points[~query], ids[~query], own, k), strict=True)]
            empty = [own[found[0]], ids[~query][found[1]], found[2]]
        return pa.table([pa.array(c) for c in empty], names=["query_id", "vec_id", "score"])

    placed = "group long, query boolean, vec_id long, embedding array<double>"
    both = vectors.mapInArrow(place(False), placed).unionByName(asked.mapInArrow(place(True), placed))
    found = both.groupBy("group").applyInArrow(rank_group, schema).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest ``embeddings`` to every hundredth one."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
