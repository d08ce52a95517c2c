"""Whitening of embeddings: projections on the principal components, each scaled to variance one.

Sums and the covariance come from all vectors, each task adding up its own.  The covariance, as wide as a vector is
long, is then taken apart on the driver: single-precision eigenvectors are a cheap start, and steps made of matrix
multiplications in extended precision double their correct digits (Ogita and Aishima).  Such a step can not tell
eigenvectors apart whose eigenvalues nearly agree; these are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/1024, from an origin that keeps usual ones positive.
STEPS, ORIGIN = 1024, 100_000
#: Larger entries leave the range in which such counts are exact.
LARGEST = 2.0 ** 40
REFINEMENTS = 12
#: Components that explain less of the variance are rounding errors, and can not be scaled to variance one.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What whitens a vector; ``components`` has one column for each eigenvalue in ``variances``, largest first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, counts: np.ndarray) -> np.ndarray:
        return self.centred(counts) @ self.components / np.sqrt(self.variances)

    def centred(self, counts: np.ndarray) -> np.ndarray:
        return _centred(counts, self.n, self.sums)


def _centred(counts: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Distance from the mean; its whole part is taken off first, so nothing is lost for large counts."""
    whole = np.array([s // n for s in sums], np.int64)
    return (counts - whole) - np.array([s % n / n for s in sums])


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and all of them are numbers within the exact range."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def _counts(vectors: pa.ListArray) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(len(vectors), -1) + ORIGIN


def _orthogonal(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit vectors made so to full precision; each turn squares what is missing."""
    for _ in range(4):
        vectors = vectors + vectors @ (np.eye(len(vectors), dtype=vectors.dtype) - vectors.T @ vectors) / 2
    return vectors


def _refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.floating]:
    """One step: corrected vectors, their eigenvalues, the correction, and the distance that it can resolve."""
    skew = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    product = vectors.T @ matrix @ vectors
    values = np.diag(product) / (1 - np.diag(skew))
    norm = lambda m: np.sqrt((m * m).sum())
    resolved = 2 * (norm(product - np.diag(values)) + norm(matrix) * norm(skew))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > resolved
    change = np.where(apart, (product + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
    return vectors + vectors @ change, values, change, resolved


def _part_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, resolved: np.floating) -> np.ndarray:
    """Turn the vectors of each run of nearly equal eigenvalues so that they fit one eigenvalue each.

    With the run's mean taken off the matrix, what remains is as small as the gaps, and double precision tells them apart.
    """
    order = np.argsort(values, kind="stable")
    vectors = vectors.copy()
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > resolved) + 1):
        if len(run) > 1:
            own = vectors[:, run]
            rest = own.T @ (matrix @ own - values[run].mean() * own)
            scale = np.abs(rest).max()
            if scale > 0:
                vectors[:, run] = own @ np.linalg.eigh(((rest + rest.T) / (2 * scale)).astype(np.float64))[1]
    return vectors


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    The largest entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for _ in range(REFINEMENTS):
        vectors, values, change, resolved = _refine(exact, vectors)
        vectors, size = _orthogonal(vectors), np.abs(change).max()
        if size < np.finfo(np.float64).eps / 64 or size >= last:
            break  # exact, or as near as rounding lets equal eigenvalues come
        last = size
        vectors = _part_clusters(exact, vectors, values, resolved)
    values = (vectors * (exact @ vectors)).sum(axis=0) * scale
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order].astype(np.float64), (vectors * signs).astype(np.float64)


def covariance(rows: DataFrame, n: int, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of each two columns of the transformed vectors.  Each task hands on one matrix of ``width`` columns."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = transform(_counts(batch["vector"]))
            total += values.T @ values
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "product": total[i, j]})

    result = np.zeros((width, width))
    for i, j, product in rows.select("vector").mapInArrow(add_up, "i int, j int, product double").groupBy("i", "j").agg(
            F.sum("product")).collect():
        result[i, j] = result[j, i] = product / n
    return result


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0, 0
    for batch in batches:
        total, n = total + _counts(batch["vector"]).sum(axis=0), n + batch.num_rows
    if n:
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "total": total, "n": [n] * len(total)})


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """Whitening by the ``components`` largest principal components of all ``vector`` values, None without a vector."""
    sums = rows.select("vector").mapInArrow(_column_sums, "i int, total long, n long").groupBy("i").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0][2], [int(total) for _, total, _ in sums]
    matrix = covariance(rows, n, len(totals), lambda counts: _centred(counts, n, totals))
    values, vectors = eigen(matrix)
    total = float(np.trace(matrix))
    kept = min(components, int((values > LEAST_SHARE * total).sum()))
    return Whitening(n, totals, vectors[:, :kept], values[:kept], total)


def _deviations(counts: np.ndarray, model: Whitening) -> pa.Array:
    """Exact squared distance from the mean, with vectors and mean multiplied by n to stay whole."""
    rest = np.array([s % model.n for s in model.sums], np.int64)
    near = counts - np.array([s // model.n for s in model.sums], np.int64)
    if (np.abs(near).max(initial=0) + 1.0) * model.n < np.sqrt(2.0 ** 62 / max(1, counts.shape[1])):
        off = near * model.n - rest
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = (near.astype(object) * model.n - rest.astype(object)) ** 2
    return pa.array([Decimal(int(total)) for total in exact.sum(axis=1)], pa.decimal128(38, 0))


def whiten(table: DataFrame, components: int = 8, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    ``deviation`` is the squared distance from the mean times n², exact; ``explained`` the component's share of the
    variance; ``identity_error`` how far the covariance of all whitened vectors is from the identity at most.

    Vectors that are null or empty, or hold a null, an infinite or not-a-number entry or one of 2^40 and more, are
    left out, and so are those shorter than the longest.  Repeated rows count and come back as often as they occur;
    ids may be null.  Components without variance have no rows: an empty table, a single vector or equal ones give none.
    """
    rows = table.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(width or 0))
    model = fit(rows, components)
    columns = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    kept = 0 if model is None else len(model.variances)
    if not kept:
        return table.sparkSession.createDataFrame([], columns).withColumnRenamed("id", row_id)
    error = float(np.abs(covariance(rows, model.n, kept, model.apply) - np.eye(kept)).max())
    shares = model.variances / model.total_variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, size = _counts(batch["vector"]), batch.num_rows * kept
            row = pa.array(np.repeat(np.arange(batch.num_rows), kept))
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(row), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(size, model.n)), _deviations(counts, model).take(row), pa.array(model.apply(counts).ravel()),
                pa.array(np.tile(shares, batch.num_rows)), pa.array(np.full(size, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("id").cast("long").alias("id"), "vector").mapInArrow(project, columns).withColumnRenamed("id", row_id)
