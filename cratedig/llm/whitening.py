"""Embeddings whitened: centred, turned to their main directions and scaled to variance one.

Vectors become whole numbers, floor(scale * x) + offset, so that sums over any number of rows are exact
and do not depend on their order. One pass adds up every dimension. A second one takes off the
mean, to the nearest whole number, and adds up products; what is left of the mean goes off the exact
sums. Each task sends one small table for all its rows.

The covariance, whose size depends on the dimensions alone, is solved where the job starts: Householder
reflections make it tridiagonal, counts of sign changes (Sturm) bisect for the largest eigenvalues, and
inverse iteration finds their directions, those of close eigenvalues kept at right angles. The
result is broadcast, and every row is projected where it lies.

Vectors that are null, or hold null or non-finite components, take no part; missing components of shorter
vectors are 0. Directions without variance are left out, so equal vectors alone give no rows. Repeated rows each count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.vectors import finite_vectors, whole_numbers

_EXACT = 1 << 53
_WHOLE = pa.decimal128(38, 0)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal T, and Q with matrix = Q T Q'."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each x: the negative terms of its Sturm sequence."""
    count, term = np.zeros(len(x), np.int64), np.ones(len(x))
    for i, d in enumerate(diagonal):
        term = d - x - (off[i - 1] ** 2 / term if i else 0)
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, all bisected at once."""
    n, around = len(diagonal), np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    size = max(abs(low[0]), abs(high[0]))
    high, least = high + size * 1e-15, np.finfo(float).tiny * max(1.0, size**2)
    place = n - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 2e-16 * size)).all():
            return middle
        less = _below(diagonal, off, middle, least) <= place
        low, high = np.where(less, middle, low), np.where(less, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """(T - shift) x = right for each shift, one column each, by elimination with row exchanges."""
    n, x = len(diagonal), right.copy()
    upper = np.zeros((n, 3, len(shifts)))
    row = np.stack([diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        below = np.stack([np.full(len(shifts), off[i]), diagonal[i + 1] - shifts, np.full(len(shifts), off[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(row[0])
        first, second = np.where(swap, below, row), np.where(swap, row, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        first[0] = np.where(np.abs(first[0]) < least, least, first[0])
        factor = second[0] / first[0]
        x[i + 1] -= factor * x[i]
        upper[i] = first
        row = np.stack([second[1] - factor * first[1], second[2] - factor * first[2], np.zeros(len(shifts))])
    row[0] = np.where(np.abs(row[0]) < least, least, row[0])
    upper[n - 1] = row
    for i in range(n - 1, -1, -1):
        for step in (1, 2):
            if i + step < n:
                x[i] -= upper[i, step] * x[i + step]
        x[i] /= upper[i, 0]
    return x


def main_directions(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max()
    if scale == 0:
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, k)
    size = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0))
    # Eigenvalues closer than this share a cluster, which starts at `cluster[i]`.
    cluster = np.arange(k)
    for i in range(1, k):
        if values[i - 1] - values[i] < 1e-3 * size:
            cluster[i] = cluster[i - 1]
    x = np.random.default_rng(5).uniform(0.5, 1.5, (len(matrix), k))
    for _ in range(5):
        x = _solve(diagonal, off, values, x / np.abs(x).max(axis=0), np.finfo(float).eps * size)
        for i in range(k):
            x[:, i] /= np.linalg.norm(x[:, i])
            for _ in range(2):
                near = x[:, cluster[i] : i]
                x[:, i] -= near @ (near.T @ x[:, i])
                x[:, i] /= np.linalg.norm(x[:, i])
    return values * scale, q @ x


@dataclass
class Whitening:
    """Everything a row needs to be whitened. `centre` and `rest` / n make up the mean, without the offset."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviation(self, centred: np.ndarray) -> list[int | None]:
        """Sum of (n * x - S)**2 for each row; None if it does not fit 64 bits."""
        largest = self.n * (int(np.abs(centred).max(initial=0)) + 1)
        if largest**2 * max(1, centred.shape[1]) < 1 << 63:
            return ((self.n * centred - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * centred.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact]

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / self.n) @ self.directions


def _products(rows: np.ndarray) -> np.ndarray:
    """rows' rows, exactly."""
    if int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < _EXACT:
        return (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def fit(vectors: DataFrame, scale: int, components: int) -> Whitening | None:
    """Fit to all rows of (id, vector); None without any variance."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, object)
        for batch in batches:
            rows = whole_numbers(batch.column(0), scale, width)
            high = rows >> 31
            n, total = n + len(rows), total + (high.sum(axis=0).astype(object) << 31) + (rows - (high << 31)).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"i": np.arange(width + 1, dtype=np.int32), "total": pa.array([n, *total], _WHOLE)})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            total += _products(whole_numbers(batch.column(0), scale, width) - centre)
        yield pa.RecordBatch.from_pydict({"i": upper[0].astype(np.int32), "j": upper[1].astype(np.int32), "total": pa.array(total[upper].tolist(), _WHOLE)})

    column = vectors.select("vector")
    found = column.mapInArrow(sums, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).collect()
    totals = [int(r.total) for r in sorted(found, key=lambda r: r.i)]
    if not width or not totals or not totals[0]:
        return None
    n, total = totals[0], totals[1:]
    centre = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = [t - n * int(c) for t, c in zip(total, centre)]
    upper = np.triu_indices(width)
    covariance = np.zeros((width, width))
    for r in column.mapInArrow(products, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        covariance[r.i, r.j] = covariance[r.j, r.i] = float(Fraction(n * int(r.total) - rest[r.i] * rest[r.j], n * n))
    trace = float(np.trace(covariance))
    if trace <= 0:
        return None
    values, directions = main_directions(covariance, min(components, width))
    kept = values > 1e-13 * trace
    values, directions = values[kept], directions[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(directions.T @ covariance @ directions - np.eye(len(values))).max())
    return Whitening(n, centre, np.array(rest, np.int64), directions, values / trace, error)


def whiten(rows: DataFrame, id_column: str, vector: str, scale: int = 64, components: int = 32) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row for each vector and component.

    The offset of the whole numbers falls out with the mean, so it is never added.
    """
    vectors = finite_vectors(rows, id_column, vector)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(vectors, scale, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.explained)
        for batch in batches:
            centred = whole_numbers(batch.column(1), scale, len(model.centre)) - model.centre
            row = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(row)),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)),
                "n": np.full(len(row), model.n),
                "deviation": pa.array(model.deviation(centred), pa.int64()).take(pa.array(row)),
                "whitened": model.whitened(centred).ravel(),
                "explained": np.tile(model.explained, len(batch)),
                "identity_error": np.full(len(row), model.identity_error),
            })

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 32 main components of every embedding, each with mean 0 and variance 1 over all of them."""
    found = whiten(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
