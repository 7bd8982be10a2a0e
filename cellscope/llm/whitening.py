"""Whitening of embedding vectors along their leading components.

The vectors are fixed-point numbers, so that counts, sums and centring are exact. Tasks add up
the covariance of their own vectors and the partial matrices are summed in a tree; only matrices
as wide as a vector is long ever reach the driver. There the leading eigenvectors come from
contour integration (FEAST): counts of eigenvalues beyond a shift cut the spectrum into short
intervals, solves with the covariance shifted along a circle around an interval project random
vectors onto its eigenvectors, and a Rayleigh-Ritz step reads them off. An interval is finished
when it yields as many components as were counted in it.

Null vectors are left out, and so are vectors whose length is not the most frequent one (the
longest of equally frequent ones). Repeated rows count as often as they occur. Components without
variance cannot be scaled; their whitened values are null. Without vectors the result is empty.
Other columns do not matter.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Eigenvalues looked for in one interval.
PER_INTERVAL = 8
#: Points on the upper half of the circle around an interval.
NODES = 8
#: Variance below this share of the whole is rounding.
NO_VARIANCE = 1e-12
_RESIDUAL = 1e-12


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Entries as the whole numbers ``floor(scale * entry) + offset``; null if any entry is null or not finite."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


# ------------------------------------------------------------------- eigenvectors


def _tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of ``v`` (Householder)."""
    a = v.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if size := np.linalg.norm(x):
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def _count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues greater than ``shift``: the positive pivots of the shifted matrix."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + abs(shift)) + np.finfo(float).tiny
    count, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *beside.tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _edge(count, k: int, low: float, high: float) -> float:
    """A shift amid the gap below the k-th largest eigenvalue; below all that equal it if there is no gap."""
    width = 1e-13 * (high - low)
    below, above = low, high
    while above - below > width:
        middle = (below + above) / 2
        found = count(middle)
        if found == k:
            gap = [middle, middle]
            for side, end in ((0, below), (1, above)):
                for _ in range(12):
                    step = (gap[side] + end) / 2
                    if count(step) == k:
                        gap[side] = step
                    else:
                        end = step
            return sum(gap) / 2
        below, above = (middle, above) if found > k else (below, middle)
    return below


def _within(v: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """Eigenvectors of the ``expected`` eigenvalues between ``low`` and ``high``, by contour integration."""
    p = len(v)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(1j * np.pi / 2 * (points + 1))
    radius = (high - low) / 2
    shifted = ((low + high) / 2 + radius * turn)[:, None, None] * np.eye(p) - v
    scale = np.abs(v).sum(axis=1).max()
    rng = np.random.default_rng(7)
    size = min(p, 2 * expected + 4)
    while True:
        basis = rng.standard_normal((p, size))
        for _ in range(30):
            solved = np.linalg.solve(shifted, np.broadcast_to(basis, (NODES, *basis.shape)))
            basis, _ = np.linalg.qr(np.einsum("k,kij->ij", weights * turn * radius / 2, solved).real)
            values, turned = np.linalg.eigh(basis.T @ v @ basis)
            basis = basis @ turned
            inside = (values > low) & (values < high)
            found = basis[:, inside]
            missed = np.linalg.norm(v @ found - found * values[inside], axis=0)
            # Values that only seem to lie inside have large residuals.
            good = missed <= _RESIDUAL * scale
            if good.sum() == expected:
                return found[:, good]
        if size == p:
            raise ArithmeticError(f"{good.sum()} of {expected} components between {low} and {high}")
        size = min(p, 2 * size)


def leading_components(v: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, falling, at most ``n`` and none without variance, and
    their unit eigenvectors as columns."""
    total = np.trace(v)
    if not total > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    # Scaled to a total variance of one, and bounded by it.
    v, top = v / total, 1.5
    if len(v) == 1:
        return np.array([total]), np.ones((1, 1))
    diagonal, beside = _tridiagonal(v)
    count = lambda shift: _count_above(diagonal, beside, shift)
    n = min(n, count(NO_VARIANCE))
    found, high, done = [], top, 0
    while done < n:
        low = _edge(count, min(n, done + PER_INTERVAL), NO_VARIANCE / 2, high)
        up_to = count(low)
        found.append(_within(v, low, high, up_to - done))
        high, done = low, up_to
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ v @ basis)
    order = np.argsort(-values)[:n]
    return values[order] * total, basis @ turned[:, order]


# ------------------------------------------------------------------- sums over all vectors


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(vectors: DataFrame, size: int, dtype: type, part) -> np.ndarray:
    """The sum of ``part(vectors of a batch)``, an array of ``size`` numbers, over all batches."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(batch.column(0)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = vectors.mapInArrow(partial, "part binary").rdd
    return parts.map(lambda r: np.frombuffer(r.part, dtype)).treeAggregate(np.zeros(size, dtype), np.add, np.add)


class Whitening(NamedTuple):
    """What whitens a vector: ``(vector - sums / n) @ components / sqrt(variances)``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _vector_length(vectors: DataFrame) -> int:
    """The most frequent length, 0 if there are no vectors."""
    sizes = vectors.groupBy(F.size("_v").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    first = sizes.first()
    return first["size"] if first else 0


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of a table with one column of fixed-point vectors, all of the given ``length``."""
    counted = _summed(vectors, length + 1, np.int64, lambda c: np.append(_matrix(c, length).sum(axis=0), len(c)))
    n, sums = int(counted[-1]), counted[:-1]
    centre = Whitening(n, sums, np.zeros(0), np.zeros((length, 0)), 0.0)

    def squares(column: pa.Array) -> np.ndarray:
        x = centre.centred(_matrix(column, length))
        return x.T @ x

    v = _summed(vectors, length * length, np.float64, squares).reshape(length, length) / n
    variances, found = leading_components(v, components)
    return Whitening(n, sums, variances, found, float(np.trace(v)))


def identity_error(vectors: DataFrame, length: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def squares(column: pa.Array) -> np.ndarray:
        y = model.whitened(_matrix(column, length))
        return y.T @ y

    return float(np.abs(_summed(vectors, k * k, np.float64, squares).reshape(k, k) / model.n - np.eye(k)).max())


def whiten(vectors: DataFrame, id_column: str, vector: Column, components: int = COMPONENTS) -> DataFrame:
    """Whitened vectors, one row for each vector that is not null.

    ``vector`` is an array of longs. Columns: the id; ``n`` vectors of the fit; ``deviation``, the
    exact squared distance of ``n`` times the vector from the sum of all (null beyond 64 bits);
    ``whitened`` values and the share of variance ``explained``, one for each component; ``identity_error``.
    """
    named = vectors.select(F.col(id_column).alias("_id"), vector.alias("_v")).where("_v is not null")
    length = _vector_length(named)
    kept = named.where(F.size("_v") == length)
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"_id {id_type}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not length:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("_id", id_column)
    model = fit(kept.select("_v"), length, components)
    error = identity_error(kept.select("_v"), length, model)
    shown, known = min(components, length), len(model.variances)
    explained = np.zeros(shown)
    explained[:known] = model.variances / (model.total_variance or 1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            x = _matrix(batch.column(1), length)
            apart = model.n * x - model.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            values = np.full((rows, shown), np.nan)
            values[:, :known] = model.whitened(x)
            offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * shown)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(rows, model.n)),
                    pa.array((apart**2).sum(axis=1), mask=~fits),
                    pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.tile(explained, rows))),
                    pa.array(np.full(rows, error)),
                ],
                names=["_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return kept.mapInArrow(apply, schema).withColumnRenamed("_id", id_column)
