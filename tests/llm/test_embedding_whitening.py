"""Whitening against exact sums and NumPy's own decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fxstreaks.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, cell int"


def symmetric(values) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    return (basis * np.asarray(values, float)) @ basis.T


@pytest.mark.parametrize(
    "matrix",
    [symmetric(np.arange(40)), symmetric(np.logspace(0, -9, 64)), symmetric([5] * 9 + [3] * 9 + [0] * 9), symmetric([1e6, *range(30)]), np.eye(4), np.zeros((3, 3)), np.array([[2.0]])],
    ids=["even", "steep", "repeated", "outlier", "identity", "zero", "single"],
)
def test_spectral_components(matrix):
    values, vectors = whitening.spectral_components(matrix)
    size = np.linalg.norm(matrix) or 1.0
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() <= 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * size


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) * 0.4).astype(np.float32)
    rows = [(i, vector.tolist(), "x", 1) for i, vector in enumerate(data)]
    odd = [(None, None), (900, []), (901, [1.0] * 5), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6)]
    repeated = [rows[3], rows[3], (None, *rows[4][1:])]
    table = spark.createDataFrame(rows + repeated + [(*row, None, None) for row in odd], SCHEMA).repartition(5)
    fitted = whitening.fit_whitening(table)
    x = np.floor(64 * np.vstack((data, data[[3, 3, 4]])).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert (fitted.n, fitted.sums) == (n, sums.tolist())
    assert fitted.identity_error < 1e-12
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = whitening.whiten(table, fitted).collect()
    assert len(got) == n
    sign = np.sign((vectors[:, ::-1] * fitted.components).sum(axis=0))
    for row in got:
        if row.vec_id is not None:
            assert int(row.deviation) == sum(int(v) ** 2 for v in n * x[row.vec_id] - sums)
            assert np.allclose(row.whitened, white[row.vec_id] * sign, atol=1e-10)


def test_vectors_without_spread_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0], "x", 1) for i in range(4)], SCHEMA)
    assert [row.whitened[1] for row in whitening.whiten(table, whitening.fit_whitening(table)).collect()] == [None] * 4
    empty = table.limit(0)
    assert whitening.fit_whitening(empty) is None
    assert whitening.whiten(empty, None).count() == 0


def test_deviations_beyond_64_bits(spark):
    table = spark.createDataFrame([(i, [3e10 * i, 1.0], "x", 1) for i in range(3)], SCHEMA)
    x = [[math.floor(64 * float(np.float32(3e10 * i))) + 1_000_000, 1_000_064] for i in range(3)]
    want = {i: sum((3 * row[k] - sum(other[k] for other in x)) ** 2 for k in range(2)) for i, row in enumerate(x)}
    assert {row.vec_id: int(row.deviation) for row in whitening.whiten(table, whitening.fit_whitening(table)).collect()} == want
