"""Clustering and whitening of vectors against brute force, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklane.llm import queries
from clicklane.llm.vector_clusters import Simplex, cluster_vectors
from clicklane.llm.whitening import jacobi, pivoted_cholesky, whiten


def lloyd(vectors: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centroids, nearest centroid and squared distance of each vector, all distances compared."""
    centres = centres.copy()
    for last in range(rounds + 1):
        squares = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        for k in set(nearest.tolist()) if last < rounds else ():
            centres[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    return centres, nearest, squares.min(1)


@pytest.mark.parametrize("kind", ["spread", "line", "ties"])
def test_clusters_equal_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    vectors = {
        "spread": rng.integers(-300, 300, (500, 20)),
        "line": rng.integers(-9, 9, (300, 1)) * np.arange(1, 9),  # pivots span a line only
        "ties": rng.integers(0, 2, (300, 4)),  # many equal vectors and distances
    }[kind]
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id long, x array<long>, cluster string")
    assigned, clusters = cluster_vectors(rows, vectors[:15].tolist(), rounds=3)
    centres, nearest, squares = lloyd(vectors, vectors[:15], 3)
    assert sorted(map(tuple, assigned.collect())) == list(zip(range(len(vectors)), nearest.tolist(), squares.tolist()))
    inertia = np.bincount(nearest, squares, 15).astype(int)
    assert sorted(map(tuple, clusters.collect())) == [(k, c.tolist(), s) for k, (c, s) in enumerate(zip(centres, inertia.tolist()))]


def test_apexes_bound_distances():
    vectors = np.random.default_rng(4).integers(-500, 500, (200, 30))
    simplex = Simplex(vectors[:40])
    a = simplex.apexes(vectors)
    low = ((a[:, None] - a[None]) ** 2).sum(2)
    mirrored = a * np.append(np.ones(a.shape[1] - 1), -1)
    high = ((a[:, None] - mirrored[None]) ** 2).sum(2)
    exact = ((vectors[:, None] - vectors[None]) ** 2).sum(2)
    assert len(simplex.pivots) > 5 and (low <= exact * (1 + 1e-9) + 1e-3).all() and (high >= exact * (1 - 1e-9) - 1e-3).all()


def test_no_vectors_and_too_large_ones(spark):
    rows = spark.createDataFrame([], "vec_id long, x array<long>")
    assert [df.count() for df in cluster_vectors(rows, [])] == [0, 0]
    assert whiten(rows).count() == 0
    far = spark.createDataFrame([(1, [1 << 40])], "vec_id long, x array<long>")
    with pytest.raises(Exception, match="64 bits"):
        cluster_vectors(far, [[0]])


def test_factor_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(5)
    for rank in (0, 1, 7, 12):
        half = rng.normal(size=(12, rank)) * 10.0 ** -np.arange(rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        values, vectors = jacobi(factor)
        assert factor.shape[1] <= 12 and np.allclose(factor @ factor.T, matrix)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(values[:rank], np.linalg.eigvalsh(matrix)[::-1][: len(values[:rank])], rtol=1e-6, atol=1e-13)


def test_whitening_equals_eigenvectors_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-50, 50, (200, 5)) @ rng.integers(-3, 3, (5, 8)) + 1_000_000  # rank 5 of 8
    vectors = np.vstack([vectors, vectors[:1].repeat(100, 0)])  # copies don't count
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, 2])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"), components=16).orderBy("vec_id").toPandas()
    fit = np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    want = ((n * vectors - sums) / n) @ directions / np.sqrt(values)
    found = np.stack(got["whitened"])
    assert found.shape == want.shape and np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert got["n"].unique().tolist() == [n] and got["deviation"].tolist() == ((n * vectors - sums) ** 2).sum(1).tolist()
    assert np.allclose(got["explained"][0], values / values.sum()) and got["identity_error"].max() < 1e-9


def test_equal_vectors_have_no_components(spark):
    got = whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in got] == [(1, 0, [], [])] * 2


def test_embedding_jobs_on_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(8)
    good = rng.normal(0, 0.2, (60, 64)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)]
    # Made up: missing, short and broken vectors, which take no part.
    rows += [(100, None, 1), (101, [*good[0].tolist()[:63], None], 1), (102, [float("nan")] * 64, 1), (103, [float("inf")] * 64, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(256 * good.astype(np.float64)).astype(np.int64)
    first = sorted(range(60), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centres, nearest, squares = lloyd(x, x[first], 5)
    got = queries.vector_clusters(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in got] == list(zip(range(60), nearest.tolist(), squares.tolist()))
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    assert all(r["inertia"] == squares.sum() and r["centroid_sha256"] == digest(centres[r["cluster"]]) for r in got)
    white = queries.whitened_embeddings(spark, str(tmp_path))
    assert white.where("abs(whitened) < 100 and identity_error < 1e-4").count() == 60 * 16
    assert white.groupBy("vec_id").agg(F.max("component").alias("c")).where("c = 16").count() == 60
