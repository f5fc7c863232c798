"""Clustering and whitening of vectors against direct computations with NumPy."""

import hashlib

import numpy as np
import pytest

from longdoc.llm import clusters, whitening

VECTORS = "vec_id long, embedding array<double>, x string, cluster string, n string"


def write_vectors(spark, folder, rows):
    """An ``embeddings`` table with extra columns whose names clash with those used inside the operators."""
    spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], VECTORS).write.parquet(f"{folder}/embeddings.parquet")


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(2)
    points = random.normal(size=(700, 64)) * np.linspace(0.2, 2, 64)
    points[500:550] = points[3]  # repeated vectors
    return points


@pytest.fixture()
def folder(spark, out_dir, points):
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    write_vectors(spark, out_dir, rows)
    return out_dir


def direct_clusters(x, ids, k, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centroids = x[order].copy()
    for _ in range(rounds):
        own = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for c in set(own.tolist()):
            centroids[c] = x[own == c].sum(axis=0) // (own == c).sum()
    apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1), centroids


def test_clusters_equal_a_direct_computation(spark, folder, points):
    x = np.floor(64 * points).astype(np.int64)
    own, distance, centroids = direct_clusters(x, range(len(x)), 16, 3)
    got = {r.vec_id: r for r in clusters.embedding_clusters(spark, folder).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == {i: (c, d) for i, (c, d) in enumerate(zip(own, distance, strict=True))}
    for r in got.values():
        assert (r.cluster_inertia, r.inertia) == (distance[own == r.cluster].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_equal_vectors(spark):
    rows = [(i, [i // 4, 0]) for i in range(8)] + [(None, [5, 5])]
    assigned, centroids = clusters.cluster(spark.createDataFrame(rows, "vec_id long, x array<long>"), k=16, rounds=5)
    # Of equal centroids the first takes all; the others stay empty where they are.
    assert len(centroids) == 9
    got = assigned.collect()
    assert len(got) == 9 and all(r.distance == 0 for r in got)
    assert len({(r.cluster, tuple(r.x)) for r in got}) == 3


def direct_whitening(x, k):
    distinct = np.unique(x, axis=0)
    sums, n = distinct.sum(axis=0), len(distinct)
    centred = distinct - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1][:, :k]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(variances[:k]), variances[:k] / variances.sum()


def test_whitened_components_equal_a_direct_computation(spark, folder, points):
    n, deviation, white, explained = direct_whitening(np.floor(256 * points).astype(np.int64), 4)
    got = whitening.embedding_components(spark, folder).toPandas().sort_values(["vec_id", "component"])
    assert got["vec_id"].tolist() == [i for i in range(len(points)) for _ in range(4)]
    assert set(got["n"]) == {n}
    assert (got["deviation"].to_numpy()[::4] == deviation).all()
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(white), atol=1e-10)
    assert np.allclose(got["explained"].to_numpy()[:4], explained, rtol=1e-10)
    assert got["identity_error"].max() < 1e-10


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 50, 50),
        [5.0] * 6 + [3.0] * 4 + [1.0],  # equal eigenvalues
        [2 + 1e-9 * i for i in range(8)] + [1.0, 0.5],  # closer than single precision can tell
        [1e9, 1.0, 1e-3, 0.0, 0.0],
        [0.0, 0.0, 0.0],
    ],
)
def test_eigenvectors_to_double_precision(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values[0], 1e-300)
    assert np.allclose(found, values, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_tables_without_variance_or_rows(spark, out_dir):
    write_vectors(spark, f"{out_dir}/one", [(1, [0.5] * 64), (2, [0.5] * 64)])
    write_vectors(spark, f"{out_dir}/none", [(1, None)])
    assert whitening.embedding_components(spark, f"{out_dir}/one").count() == 0
    assert whitening.embedding_components(spark, f"{out_dir}/none").count() == 0
    assert {(r.cluster, r.distance) for r in clusters.embedding_clusters(spark, f"{out_dir}/one").collect()} == {(0, 0)}
    assert clusters.embedding_clusters(spark, f"{out_dir}/none").count() == 0
