"""Turns vectors into uncorrelated components of unit variance (PCA whitening).

The covariance is factored by Cholesky's method with pivoting, which also shows
its rank. One-sided Jacobi rotations then make the columns of the triangular
factor orthogonal: their squared lengths are the eigenvalues and their directions
the components, so small eigenvalues keep their relative accuracy. Tasks reduce
their vectors to one matrix each; only the sum of these comes to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklane.llm.shared import stored, total_arrays

SUM = "one int, total array<{}>"
SWEEPS = 60  # far more than rotations need to settle


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` = ``matrix`` (symmetric, no negative eigenvalue), and as many columns as its rank.

    Each step takes the row with the most variance left, so that ``L`` is
    triangular but for the order of its rows.
    """
    left, columns = np.diag(matrix).copy(), np.zeros((len(matrix), 0))
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    while columns.shape[1] < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        taken = left < 0
        column[taken] = 0
        columns = np.column_stack([columns, column])
        left = left - column**2
        left[taken | (np.arange(len(left)) == pivot)] = -1
    return columns


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns: ``factor`` is rotated until its columns are orthogonal."""
    a = factor.copy()
    for _ in range(SWEEPS):
        turned = False
        for i in range(a.shape[1] - 1):
            for j in range(i + 1, a.shape[1]):
                p, q, r = a[:, i] @ a[:, i], a[:, j] @ a[:, j], a[:, i] @ a[:, j]
                if abs(r) > 4 * len(a) * np.finfo(float).eps * np.sqrt(p * q):
                    turned = True
                    angle = np.arctan2(2 * r, p - q) / 2
                    c, s = np.cos(angle), np.sin(angle)
                    a[:, i], a[:, j] = c * a[:, i] + s * a[:, j], c * a[:, j] - s * a[:, i]
        if not turned:
            break
    values = (a**2).sum(0)
    order = np.argsort(-values)
    return values[order], a[:, order] / np.sqrt(values[order])


def _summed(width: int, of: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each partition: the sum of ``of`` over its vectors, some at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total])], ["one", "total"])

    return run


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every row of ``vectors`` (``vec_id``, ``x``: integers).

    Mean and covariance are those of the ``n`` distinct vectors, so that copies
    do not count more. ``whitened`` is the vector in up to ``components``
    components, those with the most variance first; there are fewer if fewer have
    any. ``explained`` holds each one's share of the variance. ``deviation`` is the sum of
    (n*x - S)^2 over the dimensions, with S their sums over the distinct
    vectors, and NULL if it exceeds 64 bits. ``identity_error`` is the largest difference
    between the covariance of the whitened distinct vectors and the identity.

    Only vectors of the most frequent length take part, the greatest of equally
    frequent ones; missing and empty ones never do.
    """
    rows = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(F.size("x") > 0)
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        empty = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)
    width = widths["width"]
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = total_arrays(fit.mapInArrow(_summed(width, lambda x: x.sum(0)), SUM.format("long")), "one", "total", "decimal(38,0)")[0]
    sums = np.array([int(s) for s in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def covariance(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        product = lambda x: (y := of(x)).T @ y
        total = np.array(total_arrays(fit.mapInArrow(_summed(width, product), SUM.format("double")), "one", "total", "double")[0])
        return total.reshape(round(len(total) ** 0.5), -1) / n

    scatter = covariance(centred)
    values, directions = jacobi(pivoted_cholesky(scatter))
    values, directions = values[:components], directions[:, :components]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(covariance(lambda x: centred(x) @ scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    @F.arrow_udf("whitened array<double>, deviation long")
    def project(x: pa.Array) -> pa.Array:
        wide = n * x.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - sums
        flat = (wide / n) @ scaled
        starts = np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32) if flat.shape[1] else np.zeros(len(flat) + 1, np.int32)
        fits = (wide.astype(np.float64) ** 2).sum(1) < 2.0**63
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(starts, flat.ravel()), pa.array((wide**2).sum(1), mask=~fits)], ["whitened", "deviation"]
        )

    shares = F.array(*(F.lit(float(v)) for v in values / max(np.trace(scatter), 1e-300)))
    return rows.select("vec_id", project("x").alias("p")).select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "p.deviation",
        "p.whitened",
        shares.cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
