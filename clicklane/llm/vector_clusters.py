"""Groups integer vectors around centroids (Lloyd's rounds), comparing few of them in full.

The distances of a vector to a few pivots fix where it can lie: together with
the pivots it forms a simplex, and in coordinates of that simplex the vector is
its apex. Distances between apexes bound those between the vectors from below,
and with one apex mirrored from above. Pivots stay the same in all rounds, so a
vector's apex is worked out once and stored with it. In each round a centroid is
compared exactly only if its lower bound is within the smallest upper bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklane.llm.shared import stored, total_arrays

PIVOTS = 12
#: Bounds are rounded; they decide only where they differ by more than this share of the scale.
SLACK = 1e-5
#: With components below this, squared distances of up to 512 components fit 64 bits.
MOST = 1 << 26
ROWS = 2048  # compared at once


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and of ``b``, integers both."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


class Simplex:
    """Pivots, and the apex of any vector over them."""

    def __init__(self, centres: np.ndarray):
        """Pivots are taken from ``centres``: the first, then the one farthest from the span of those before."""
        self.pivots, self.base = centres[:1], np.zeros((1, 0))
        scale = float(max(1, _squared(centres, centres[:1]).max()))
        while len(self.pivots) < PIVOTS:
            apexes = self.apexes(centres)
            far = int(apexes[:, -1].argmax())
            if apexes[far, -1] ** 2 <= 1e-4 * scale:
                break
            self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apexes[far]])
            self.pivots = np.vstack([self.pivots, centres[far]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector; the last is its height over the span of the pivots."""
        squares = _squared(vectors, self.pivots).astype(np.float64)
        # |v|^2 + |p|^2 - d(v, p)^2 = 2 v.p, and the first pivot is the origin.
        products = (squares[:, :1] + (self.base[1:] ** 2).sum(1) - squares[:, 1:]) / 2
        flat = np.linalg.solve(self.base[1:], products.T).T if len(self.pivots) > 1 else np.zeros((len(vectors), 0))
        return np.column_stack([flat, np.sqrt(np.maximum(0, squares[:, 0] - (flat**2).sum(1)))])


def _nearest(vectors: np.ndarray, apexes: np.ndarray, centres: np.ndarray, centre_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    flat = ((apexes[:, None, :-1] - centre_apexes[None, :, :-1]) ** 2).sum(2)
    low = flat + (apexes[:, None, -1] - centre_apexes[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + centre_apexes[None, :, -1]) ** 2
    slack = SLACK * ((apexes**2).sum(1) + (centre_apexes**2).sum(1).max() + 1)
    row, centre = np.nonzero(low <= (high.min(1) + slack)[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centre] = ((vectors[row] - centres[centre]) ** 2).sum(1)
    nearest = exact.argmin(1)
    return nearest, exact[np.arange(len(exact)), nearest]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray, centre_apexes: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, nearest centroids, distances) of a few rows at a time; the columns are vec_id, x, apex."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            vectors = _matrix(part.column(1), centres.shape[1])
            yield part.column(0), vectors, *_nearest(vectors, _matrix(part.column(2), centre_apexes.shape[1]), centres, centre_apexes)


def _with_apexes(simplex: Simplex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), simplex.pivots.shape[1])
            if len(vectors) and max(vectors.max(), -vectors.min()) >= MOST:
                raise ValueError(f"a component reaches {MOST}, so squared distances may exceed 64 bits")
            apexes = simplex.apexes(vectors)
            lists = pa.ListArray.from_arrays(np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32), apexes.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["vec_id", "x", "apex"])

    return run


def _cluster_sums(centres: np.ndarray, centre_apexes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each centroid that is nearest to any vector of a partition: how many, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
        for _, vectors, nearest, _ in _assigned(batches, centres, centre_apexes):
            np.add.at(sums, nearest, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "sums"])

    return run


def _assignments(centres: np.ndarray, centre_apexes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, centres, centre_apexes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, centres: list[list[int]], rounds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Clusters of ``vectors`` (``vec_id``, ``x``: integers, as many in every row as in each of ``centres``).

    Each round assigns every vector to the nearest centroid, the first of
    equally near ones, and moves every centroid that has vectors to their mean,
    rounded down. Then vectors are assigned once more. All of it is exact.

    Returns the vectors (``vec_id``, ``cluster``, squared ``distance``), and the
    clusters (``cluster``, ``centroid``, ``inertia``: the sum of its distances,
    0 without vectors). Repeated rows count each time. Without centres, which
    is possible only without vectors, both are empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("x").cast("array<long>"))
    if not centres:
        nothing = spark.createDataFrame([], "cluster int, centroid array<long>, inertia long")
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), nothing
    current = np.array(centres, np.int64)
    simplex = Simplex(current)
    rows = stored(rows.mapInArrow(_with_apexes(simplex), "vec_id long, x array<long>, apex array<double>"), "vectors-with-apexes")
    for _ in range(rounds):
        parts = rows.mapInArrow(_cluster_sums(current, simplex.apexes(current)), "cluster int, sums array<long>")
        for cluster, (n, *sums) in total_arrays(parts, "cluster", "sums", "decimal(38,0)").items():
            current[cluster] = [int(s) // int(n) for s in sums]
    assigned = rows.mapInArrow(_assignments(current, simplex.apexes(current)), "vec_id long, cluster int, distance long")
    assigned = stored(assigned, "vectors-by-cluster")
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("inertia"))
    found = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(current)], "cluster int, centroid array<long>")
    return assigned, found.join(inertia, "cluster", "left").fillna(0, ["inertia"])
