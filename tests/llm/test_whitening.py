"""Whitening against numpy's dense eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import whitening


@pytest.mark.parametrize("spread", ["close", "steep", "equal", "flat"])
def test_leading_components(spread):
    rng = np.random.default_rng(3)
    p = 40
    values = {"close": np.linspace(1, 1.1, p), "steep": 10.0 ** -np.arange(p), "equal": np.repeat([5.0, 2.0, 1.0, 0.5], 10), "flat": np.append(np.ones(5), np.zeros(p - 5))}[spread]
    turn, _ = np.linalg.qr(rng.standard_normal((p, p)))
    v = turn @ np.diag(values) @ turn.T
    v = (v + v.T) / 2
    found, vectors = whitening.leading_components(v, 16)
    expected = np.sort(values)[::-1][:16]
    expected = expected[expected > whitening.NO_VARIANCE * values.sum()]
    assert found == pytest.approx(expected, rel=1e-4)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(v @ vectors - vectors * found).max() < 1e-12 * values.sum()


def test_counts_of_eigenvalues():
    rng = np.random.default_rng(4)
    a = rng.standard_normal((30, 30))
    v = a + a.T
    diagonal, beside = whitening._tridiagonal(v)
    for shift in np.linspace(-12, 12, 41):
        assert whitening._count_above(diagonal, beside, shift) == (np.linalg.eigvalsh(v) > shift).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    rows = [(i, v, "own") for i, v in enumerate(x.tolist())]
    odd = [(900, None, ""), (901, [float("nan")] * 12, ""), (902, [float("inf")] + [0.0] * 11, ""), (903, [None] + [0.0] * 11, ""), (904, [1.0], ""), (905, [], "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").repartition(3)
    point = whitening.fixed_point(F.col("embedding"), 64, 1_000_000)
    got = sorted(whitening.whiten(vectors, "vec_id", point, 8).collect())
    assert [r.vec_id for r in got] == list(range(300))
    q = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    y = q - q.sum(axis=0) / 300
    e, w = np.linalg.eigh(y.T @ y / 300)
    e, w = e[::-1][:8], w[:, ::-1][:, :8]
    expected, found = y @ w / np.sqrt(e), np.array([r.whitened for r in got])
    assert np.abs(expected * np.sign((expected * found).sum(axis=0)) - found).max() < 1e-8
    assert [r.deviation for r in got] == ((300 * q - q.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[0].explained == pytest.approx((e / np.trace(y.T @ y / 300)).tolist()) and got[0].identity_error < 1e-10
    assert whitening.whiten(vectors.limit(0), "vec_id", point).count() == 0


def test_vectors_without_variance(spark):
    rows = [(k, [1.0, 2.0, float(k % 2)]) for k in range(4)]
    point = whitening.fixed_point(F.col("v"), 1)
    got = whitening.whiten(spark.createDataFrame(rows, "id long, v array<double>"), "id", point).collect()
    assert all(abs(r.whitened[0]) == 1 and r.whitened[1:] == [None, None] and r.explained == [1, 0, 0] for r in got)
    alone = whitening.whiten(spark.createDataFrame(rows[:1], "id long, v array<double>"), "id", point).first()
    assert (alone.n, alone.deviation, alone.whitened, alone.explained) == (1, 0, [None] * 3, [0, 0, 0])
