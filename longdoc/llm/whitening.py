"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance of all vectors is added up across the cluster; its eigenvectors
are the components. They are first found in single precision, which is cheap,
and then corrected by matrix products in double precision. Every correction
about doubles the number of right digits. Eigenvalues too close to be told apart
by the products at hand are taken together, and the small problem of their common
subspace is solved on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.clusters import whole_steps
from longdoc.llm.tables import keep, read
from longdoc.llm.vectors import as_lists, as_matrix, finite, totals

COMPONENTS = 4
STEPS_PER_UNIT = 256
_CORRECTIONS = 8


def _runs(values: np.ndarray, slack: float) -> list[np.ndarray]:
    """Places of values that lie within ``slack`` of a neighbour, as one list per run."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > slack) + 1)
    return [run for run in runs if len(run) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from the single-precision solution. Each step measures how far the
    vectors X are from orthonormal (R = 1 - X'X) and from diagonalising the
    matrix (S = X'AX), and corrects both to first order.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(_CORRECTIONS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        slack = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= slack
        # Half of r makes the vectors orthonormal again; the rest turns them towards the eigenvectors.
        middle = (values[None, :] + values[:, None]) / 2
        step = r / 2 + np.where(close, 0, (s + middle * r) / np.where(close, 1, gaps))
        x = x + x @ step
        for run in _runs(values, slack):
            basis = np.linalg.qr(x[:, run])[0]
            inner = basis.T @ (a @ basis - values[run].mean() * basis)
            x[:, run] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if np.linalg.norm(step) < 1e-15:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    # Of the two signs, the one that makes the largest entry positive.
    x *= np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return values[order] * scale, x


@dataclass
class Whitening:
    """Mean and components of the distinct vectors that ``fit`` has seen."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    axes: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes / np.sqrt(self.variances)

    def apply(self, vector: Column) -> Column:
        """The whitened components of a vector column, as an array of doubles."""

        def whitened(column: pa.Array) -> pa.Array:
            return as_lists(self.project(as_matrix(column)))

        return F.arrow_udf(whitened, "array<double>")(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the whitened ``vectors(x)`` is from the identity, at most."""
        k = len(self.variances)

        def products(batch: pa.RecordBatch) -> np.ndarray:
            white = self.project(as_matrix(batch.column("x")))
            return np.concatenate((white.sum(axis=0, keepdims=True), white.T @ white))

        found = totals(vectors, products, k * (k + 1), "double").reshape(k + 1, k) / self.rows
        return float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max(initial=0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the first ``components`` of ``vectors(x)``, lists of whole numbers of one length.

    The driver holds a matrix of the vectors' length squared, whatever the
    number of rows. Components without variance are left out, so constant
    vectors give none. Without any vector there is nothing to learn: None.
    """
    some = vectors.first()
    if some is None:
        return None
    width = len(some.x)

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(as_matrix(batch.column("x")).sum(axis=0), len(batch))

    *sums, rows = totals(vectors, counted, width + 1, "long").tolist()
    mean = np.array(sums) / rows

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = as_matrix(batch.column("x")) - mean
        return centred.T @ centred

    covariance = totals(vectors, products, width * width, "double").reshape(width, width) / rows
    variances, axes = eigenvectors((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    used = int((variances[:components] > 1e-12 * total).sum())
    return Whitening(rows, np.array(sums), variances[:used], total, axes[:, :used])


def _deviation(x: Column, rows: int, sums: np.ndarray) -> Column:
    """Squared distance of ``rows`` times x from ``sums``; null where it doesn't fit 64 bits."""
    apart = F.zip_with(x, F.array(*map(F.lit, sums.tolist())), lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(rows).cast("long")), s.cast("long")))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, c: F.try_add(total, F.try_multiply(c, c)))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all ``embeddings``, learned from the distinct ones.

    Components are counted in steps of 1/256, so that sums over them are exact.
    Null and non-finite vectors, and those of another length than most, take no
    part.
    """
    sound = read(spark, root, "embeddings").where(finite(F.col("embedding")))
    length = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = sound.where(F.size("embedding") == (length.length if length else 0)).select(
        "vec_id", whole_steps(F.col("embedding"), STEPS_PER_UNIT).alias("x")
    )
    distinct = keep(vectors.select("x").distinct(), "distinct_vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(distinct)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    white = vectors.select("vec_id", _deviation(F.col("x"), model.rows, model.sums).alias("deviation"), model.apply(F.col("x")).alias("white"))
    return white.select("vec_id", "deviation", F.posexplode_outer("white").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error(distinct)).alias("identity_error"),
    )
