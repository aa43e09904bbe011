"""Whitening: turn vectors into uncorrelated components of variance one.

The covariance is summed over all vectors in parallel, each centred before it is
multiplied.  It has one entry per pair of dimensions however many vectors there are,
so the driver can solve for its leading components: Householder reflections make it
tridiagonal, Sturm counts bisect for the largest eigenvalues, and inverse iteration
finds their vectors, which are made orthogonal again where eigenvalues lie close
together.  The components then travel to the tasks, which project every vector.

Vectors that are null or hold null or non-finite entries take no part.  If lengths
differ, those of the commonest length count (of equally common ones the longest).
Directions without variance cannot be scaled to one and give no component; a table
without usable vectors gives no model.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
#: Shares of the total variance below this are rounding errors.
_NO_VARIANCE = 1e-11


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


@dataclass
class Moments:
    """Count, exact sums and covariance of vectors; the mean is ``centre + rest``."""

    rows: int
    sums: list[int | float]
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    moments: Moments
    #: One column per component, by falling variance.
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance per component."""
        return self.variances / np.trace(self.moments.covariance)


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _of_width(vectors: DataFrame, column: str, width: int) -> DataFrame:
    return vectors.where(is_complete(F.col(column)) & (F.size(column) == width))


def measure_moments(vectors: DataFrame, column: str) -> Moments | None:
    """Count, mean and covariance (divisor: the count) of the usable vectors."""
    usable = vectors.where(is_complete(F.col(column)) & (F.size(column) > 0)).select(column)
    widths = usable.groupBy(F.size(column).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common
    usable = _of_width(usable, column, width)
    totals = usable.select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"))
    sums = [total for _, total in sorted(totals.collect())]
    means = [Fraction(total) / n for total in sums]
    centre = np.array([float(mean) for mean in means])
    rest = np.array([float(mean - Fraction(c)) for mean, c in zip(means, centre.tolist(), strict=True)])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            away = as_matrix(batch.column(0)) - centre - rest
            products += away.T @ away
        rows = pa.array(list(products), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), rows], ["i", "products"])

    parts = usable.mapInArrow(multiply, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    covariance = np.zeros((width, width))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("product").alias("total")).collect():
        covariance[i, j] = total / n
    return Moments(n, sums, centre, rest, (covariance + covariance.T) / 2)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors that reduce a symmetric matrix."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        size = np.sqrt(v @ v)
        v = v / size if size else v
        rest = a[k:, k + 1 :]
        rest -= 2 * np.outer(rest @ v, v)
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(v, v @ rest)
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, each halved
    in by counting how many eigenvalues lie below a point."""
    squares = np.append(0.0, off**2)
    reach = np.append(np.abs(off), 0.0) + np.append(0.0, np.abs(off))
    tiny = max(float((np.abs(diagonal) + reach).max()), 1e-300) * _EPS**2
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max() + tiny)
    below_own = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares, strict=True):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high = np.where(below > below_own, middle, high)
        low = np.where(below > below_own, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for every shift and its column, by elimination with row exchanges."""
    n, tiny = len(diagonal), (float(np.abs(np.append(diagonal, off)).max()) or 1.0) * _EPS
    x = right.copy()
    # The three upper diagonals of the eliminated matrix.
    own, next_, after = diagonal[:, None] - shifts, np.zeros_like(x), np.zeros_like(x)
    next_[:-1] = off[:, None]
    for i in range(n - 1):
        swap = np.abs(off[i]) > np.abs(own[i])
        upper = np.where(swap, off[i], np.where(np.abs(own[i]) < tiny, tiny, own[i]))
        factor = np.where(swap, own[i], off[i]) / upper
        first, second, beyond = next_[i].copy(), own[i + 1].copy(), next_[i + 1].copy()
        own[i], next_[i], after[i] = upper, np.where(swap, second, first), np.where(swap, beyond, 0)
        own[i + 1] = np.where(swap, first, second) - factor * next_[i]
        next_[i + 1] = np.where(swap, 0, beyond) - factor * after[i]
        top, bottom = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        x[i], x[i + 1] = top, bottom - factor * top
    own[-1] = np.where(np.abs(own[-1]) < tiny, tiny, own[-1])
    for i in range(n - 1, -1, -1):
        known = (next_[i] * x[i + 1] if i + 1 < n else 0) + (after[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = (x[i] - known) / own[i]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, largest first, and their unit vectors as columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, min(count, len(matrix)))
    close = 1e-3 * max(float(np.abs(values).max()), 1e-300)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), len(values)))
    for _ in range(4):
        vectors = _solve(diagonal, off, values, vectors / np.sqrt((vectors**2).sum(axis=0)))
        start = 0
        for i in range(len(values)):
            if i and values[i - 1] - values[i] > close:
                start = i
            for _ in range(2):  # once more for what rounding left over
                vectors[:, i] /= np.sqrt(vectors[:, i] @ vectors[:, i])
                vectors[:, i] -= vectors[:, start:i] @ (vectors[:, start:i].T @ vectors[:, i])
            vectors[:, i] /= np.sqrt(vectors[:, i] @ vectors[:, i])
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return values, vectors


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening | None:
    """Learn the leading components from all usable vectors; None without any."""
    moments = measure_moments(vectors, column)
    if moments is None:
        return None
    values, found = leading_components(moments.covariance, components)
    real = values > _NO_VARIANCE * max(np.trace(moments.covariance), 1e-300)
    return Whitening(moments, found[:, real], values[real])


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with the column ``whitened``: one number per component."""
    centre, rest = model.moments.centre, model.moments.rest
    scaled = model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(rows):
        return rows.__class__(list((np.stack(rows.to_list()).astype(np.float64) - centre - rest) @ scaled))

    return _of_width(vectors, column, len(centre)).withColumn("whitened", project(F.col(column)))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at its worst entry."""
    moments = measure_moments(whitened, "whitened")
    return 0.0 if moments is None else float(np.abs(moments.covariance - np.eye(len(moments.centre))).max())
