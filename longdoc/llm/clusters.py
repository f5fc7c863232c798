"""Centroid clustering with distances that are updated, not computed anew.

The squared distance of a vector x to a centroid c is x.x - 2 x.c + c.c. Only
the products x.c depend on both, so every vector keeps its product with each
centroid. When a centroid moves, a product changes by x times the move, and only
the components that moved count. Late rounds, in which few components still
change, cost little more than reading the table. All numbers are whole, so the
updated products are exact, however many rounds there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.tables import keep, read
from longdoc.llm.vectors import as_lists, as_matrix, finite, totals

CENTROIDS = 16
ROUNDS = 3
DIMENSIONS = 64
STEPS_PER_UNIT = 64


def first_by_hash(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors picked by a hash of seed and id: the same ones whatever the order of the rows."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = vectors.select("x", "vec_id", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "vec_id", "x").limit(k)
    return np.array([row.x for row in picked.collect()], dtype=np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Bring the products up to date with the centroids' moves and assign every vector anew."""
    squares = (centroids**2).sum(axis=1)
    changed = [(c, at, moves[c, at]) for c, at in enumerate(map(np.flatnonzero, moves)) if len(at)]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = as_matrix(batch.column("x"))
            products = as_matrix(batch.column("products")).copy()
            for centroid, places, by in changed:
                products[:, centroid] += x[:, places] @ by
            apart = squares - 2 * products
            # The first of several equally near centroids is the one with the smallest number.
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(x)), nearest] + (x**2).sum(axis=1)
            done = batch.drop_columns(["products", "cluster", "distance"])
            for name, column in (("products", as_lists(products)), ("cluster", pa.array(nearest.astype(np.int32))), ("distance", pa.array(distance))):
                done = done.append_column(name, column)
            yield done

    return vectors.mapInArrow(update, vectors.schema)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of every cluster's mean; an empty cluster keeps its centroid."""
    k, width = centroids.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, cluster = as_matrix(batch.column("x")), batch.column("cluster").to_numpy()
        out = np.zeros((k, width + 1), dtype=np.int64)
        for c in np.unique(cluster):
            own = x[cluster == c]
            out[c, 0], out[c, 1:] = len(own), own.sum(axis=0)
        return out

    found = totals(vectors.select("x", "cluster"), sums, k * (width + 1), "long").reshape(k, width + 1)
    counts = found[:, :1]
    return np.where(counts > 0, found[:, 1:] // np.maximum(counts, 1), centroids)


def cluster(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors(vec_id, x)``, lists of whole numbers of one length, to ``k`` centroids.

    The centroids start as vectors picked by a hash of their id. Each round
    assigns every vector to the nearest one (ties: the smaller number) and moves
    the centroids to the floor of their vectors' mean; a last assignment
    follows. Returns (vec_id, x, cluster, distance), the distance squared, and
    the centroids. Repeated ids and vectors count as often as they occur; with
    fewer than ``k`` vectors each starts a cluster. Products must fit 64 bits,
    so components should stay below a hundred million or so.
    """
    centroids = first_by_hash(vectors, k, seed)
    if not len(centroids):
        return vectors.select("vec_id", "x", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    rows = vectors.select(
        "vec_id",
        F.col("x").cast("array<long>").alias("x"),
        F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("products"),
        F.lit(0).alias("cluster"),
        F.lit(0).cast("long").alias("distance"),
    )
    rows = keep(_moved(rows, centroids, centroids), "clusters")
    for _ in range(rounds):
        means = _means(rows, centroids)
        if (means == centroids).all():
            break  # nothing would change in later rounds either
        rows = keep(_moved(rows, means, means - centroids), "clusters")
        centroids = means
    return rows.select("vec_id", "x", "cluster", "distance"), centroids


def whole_steps(vector: Column, steps_per_unit: int) -> Column:
    """The floor of every component, counted in steps of ``1 / steps_per_unit``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps_per_unit))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen clusters of the 64-component ``embeddings``, with each cluster's inertia and centroid.

    Vectors of another length, and null or non-finite ones, take no part.
    """
    sound = finite(F.col("embedding")) & (F.size("embedding") == DIMENSIONS)
    vectors = read(spark, root, "embeddings").where(sound)
    assigned, centroids = cluster(vectors.select("vec_id", whole_steps(F.col("embedding"), STEPS_PER_UNIT).alias("x")))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per cluster, so safe to broadcast.
    clusters = spark.createDataFrame(
        [
            (c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
            for c, x in enumerate(centroids.tolist())
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
