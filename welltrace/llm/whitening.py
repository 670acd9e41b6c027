"""Whiten vectors: turn them into uncorrelated components of variance one.

The components are the leading eigenvectors of the covariance, found by
spectral divide and conquer. The covariance, shifted by its mean eigenvalue, has a
polar factor that is 1 on the eigenvectors above the shift and -1 on those
below. Half the factor plus the identity is therefore the projector on the
upper ones, and each half is split again. Polar factors come from dynamically
weighted Halley steps (QDWH). Only sums over all vectors reach the driver; the
fitted components are broadcast and applied in the tasks that read the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that add up what the reading tasks found.
_ADDERS = 32


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without the eigenvalue zero."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.norm(np.linalg.inv(x)), 1e-17)
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if change < 1e-13 * np.sqrt(n) or 1 - low < 1e-15 and change < 1e-6:
            break
    return x


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n, mean = len(a), np.trace(a) / max(1, len(a))
    shifted = a - mean * np.eye(n)
    if n < 2 or np.linalg.norm(shifted) <= 4e-16 * n * abs(mean):
        return np.diag(a)[:k], np.eye(n)[:, :k]
    try:
        factor = polar_factor(shifted)
    except np.linalg.LinAlgError:  # the mean is an eigenvalue itself
        factor = polar_factor(shifted + 1e-14 * np.linalg.norm(shifted) * np.eye(n))
    upper = min(n - 1, max(1, round((n + np.trace(factor)) / 2)))
    start = np.random.default_rng(n).standard_normal((n, n))
    for _ in range(2):
        above = (start + factor @ start)[:, :upper]
        below = (start - factor @ start)[:, upper:]
        start = np.linalg.qr(np.hstack([above, below]))[0]
    values, vectors = [], []
    for basis in (start[:, :upper], start[:, upper:]):
        if k > sum(map(len, values)):
            part = basis.T @ a @ basis
            found, within = leading_components((part + part.T) / 2, k - sum(map(len, values)))
            values.append(found)
            vectors.append(basis @ within)
    return np.concatenate(values), np.hstack(vectors)


@dataclass
class Whitening:
    """``rows`` vectors with these ``sums``; ``axes`` holds a component of variance ``variances`` in each column.

    ``explained`` is each component's share of the whole variance, ``identity_error``
    the largest deviation of the whitened vectors' covariance from the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The components of each vector; those without variance are zero."""
        spread = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.inf)
        return (vectors - self.sums / max(1, self.rows)) @ self.axes / spread


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them numbers."""
    return F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))) & (F.size(vector) > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``add`` makes of each batch of vectors, summed in each task, then in a few."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = add(_matrix(batch.column(0)))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["sums", "kind"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = None, ""
        for batch in batches:
            for sums, kind in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                total = np.frombuffer(sums, kind) if total is None else total + np.frombuffer(sums, kind)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([kind])], names=["sums", "kind"])

    schema = "sums binary, kind string"
    found = vectors.mapInArrow(read, schema).repartition(_ADDERS).mapInArrow(join, schema).collect()
    return sum(np.frombuffer(r.sums, r.kind) for r in found) if found else None


def _of_one_size(table: DataFrame, vector_col: str) -> DataFrame:
    """The usable vectors, without those of another length than most have."""
    vectors = table.select(F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (common["n"] if common else 0))


def fit_whitening(table: DataFrame, vector_col: str, components: int = 8) -> Whitening:
    """Fit the leading components on all vectors of a table.

    Left out are null vectors, empty ones, those with an entry that is null or
    not finite, and those of another length than most. Sums of whole numbers
    are exact. The covariance is divided by the number of vectors, which are centred
    before they are multiplied.
    """
    vectors = _of_one_size(table, vector_col)
    counted = _summed(vectors, lambda x: np.append(x.sum(0), x.dtype.type(len(x))))
    if counted is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    rows, sums = int(counted[-1]), counted[:-1]
    mean, n = sums / rows, len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _summed(vectors, products).reshape(n, n) / rows
    variances, axes = leading_components(covariance, components)
    whole = np.trace(covariance)
    variances = np.where(variances > 1e-14 * whole, variances, 0.0)
    fitted = Whitening(rows, sums, axes, variances, variances / whole if whole else variances)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    k = len(variances)
    found = _summed(vectors, whitened_products) / rows
    error = found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.diag(variances > 0)
    fitted.identity_error = float(np.abs(error).max())
    return fitted


def whiten(table: DataFrame, fitted: Whitening, vector_col: str, name: str = "whitened") -> DataFrame:
    """``table`` with the components of each vector as array ``name``, without rows that can't be fitted on.

    An input column of that name is replaced.
    """
    kept = [f for f in table.schema.fields if f.name != name]
    rows = table.select(*[f"`{f.name}`" for f in kept], F.col(vector_col).alias("vector to read")).where(
        usable(F.col("vector to read")) & (F.size("vector to read") == len(fitted.sums)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = fitted.project(_matrix(batch.column(len(kept))))
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=[*[f.name for f in kept], name])

    return rows.mapInArrow(project, T.StructType([*kept, T.StructField(name, T.ArrayType(T.DoubleType()))]))
