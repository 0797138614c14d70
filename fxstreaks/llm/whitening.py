"""Whiten embeddings with the principal components of the whole table.

Spark sums the vectors and then their centred products, one small matrix for
each task, so no vector leaves its task. The covariance has one row for each
dimension, whatever the table's size. It is split on the driver by spectral
divide and conquer: the polar factor of the covariance minus a shift is +1 on
the components above the shift and -1 on those below, which gives a projector
on either part, and each part is split again. The components are then broadcast
and applied to every vector.

An entry ``c`` counts as the whole number ``floor(64 * c) + 1000000``, so sums
are exact. Vectors that are null or empty, or hold a null, NaN or infinite
entry, are left out, and so are those of another length than most. Repeated rows
count each time, rows without ``vec_id`` are kept, and other columns are
ignored. A direction in which the vectors do not vary cannot be scaled: its
``whitened`` values are null. Entries are exact up to a magnitude of 2**40.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 32
BATCH_VECTORS = 4096


class Whitening(NamedTuple):
    """What is fitted: the number of vectors, sums of each dimension, components and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def scales(self) -> np.ndarray:
        """Factors that give components unit variance; NaN for those without any."""
        floor = len(self.sums) * np.finfo(float).eps * self.variances.max(initial=0.0)
        return np.where(self.variances > floor, 1 / np.sqrt(np.maximum(self.variances, floor or 1.0)), np.nan)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by weighted Halley steps on QR decompositions."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = np.finfo(float).eps  # no singular value that matters is smaller
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square)) if square < 1 else 0.0
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))
        step = (b / c) * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved = np.linalg.norm(step - x)
        x = (step + step.T) / 2
        if moved < 1e-14 * n and low > 1 - 1e-14:
            break
    return x


def _split(matrix: np.ndarray, shift: float, start: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the components above ``shift``, and their number."""
    n = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
    basis = start
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    return basis, round(np.trace(projector))


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.linalg.norm(matrix)
    mixing = np.random.default_rng(0)

    def divide(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(part)
        off = part - np.diag(np.diag(part))
        if n == 1 or np.linalg.norm(off) <= np.finfo(float).eps * size:
            return np.diag(part).copy(), np.eye(n)
        best = None
        middle, spread = np.trace(part) / n, np.linalg.norm(part - np.trace(part) / n * np.eye(n)) / np.sqrt(n)
        for lean in (0.0, 0.2, -0.2, 0.45, -0.45, 0.7, -0.7):  # the mean lies inside the spectrum; move off an eigenvalue there
            basis, k = _split(part, middle + lean * spread, np.linalg.qr(mixing.standard_normal((n, n)))[0])
            turned = basis.T @ part @ basis
            left = np.linalg.norm(turned[k:, :k])
            if 0 < k < n and (best is None or left < best[0]):
                best = left, k, basis, (turned + turned.T) / 2
            if best and best[0] <= 8 * n * np.finfo(float).eps * size:
                break
        if best is None:  # all eigenvalues are equal to rounding
            return np.diag(part).copy(), np.eye(n)
        _, k, basis, turned = best
        high, low = divide(turned[:k, :k]), divide(turned[k:, k:])
        return np.concatenate((high[0], low[0])), np.hstack((basis[:, :k] @ high[1], basis[:, k:] @ low[1]))

    values, vectors = divide((matrix + matrix.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, lengths and joined whole numbers of the vectors that count."""
    column = batch.column("vector")
    length = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    entries = column.flatten()
    values = np.asarray(entries.fill_null(np.nan), np.float64)
    broken = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    ends = np.cumsum(length)
    kept = (length > 0) & (broken[ends] == broken[ends - length])
    numbers = np.floor(GRID * np.where(np.isfinite(values), values, 0)).astype(np.int64) + OFFSET
    return np.flatnonzero(kept), length[kept], numbers[np.repeat(kept, length)]


def _matrix(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole numbers of the vectors with ``width`` entries."""
    rows, length, numbers = _vectors(batch)
    return rows[length == width], numbers[np.repeat(length == width, length)].reshape(-1, width)


def _centred(numbers: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; whole numbers are subtracted first, so nothing cancels."""
    mean, rest = sums // n, (sums % n) / n
    return (numbers - mean) - rest


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length, the number of vectors and the sum of each dimension."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        _, length, _ = _vectors(batch)
        for width in np.unique(length).tolist():
            numbers = _matrix(batch, width)[1]
            n, sums = found.get(width, (0, 0))
            found[width] = n + len(numbers), sums + numbers.sum(axis=0)
    for width, (n, sums) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(sums)],
            names=["width", "place", "n", "total"],
        )


def _sum_products(vectors: DataFrame, prepare: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of their products with themselves, a matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_VECTORS):
                part = prepare(batch.slice(low, BATCH_VECTORS))
                total += part.T @ part
        cell = np.flatnonzero(np.triu(np.ones((width, width))))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], names=["cell", "total"])

    cells = vectors.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    upper = np.zeros(width * width)
    upper[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    upper = upper.reshape(width, width)
    return upper + np.triu(upper, 1).T


def _listed(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit on all vectors of ``column``; None if no vector counts.

    The result also holds the largest error of the whitened vectors' covariance,
    measured over all of them.
    """
    vectors = _listed(vectors, column).select("vector")
    sums = vectors.mapInArrow(_sum_vectors, "width long, place long, n long, total long").groupBy("width", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    best = sums.groupBy("width").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if best is None:
        return None
    width, n = best["width"], best["n"]
    totals = [int(row["total"]) for row in sums.where(F.col("width") == width).orderBy("place").collect()]
    held = np.array(totals)
    covariance = _sum_products(vectors, lambda batch: _centred(_matrix(batch, width)[1], n, held), width) / n
    variances, components = spectral_components(covariance)
    fitted = Whitening(n, totals, components, variances, float(np.trace(covariance)), 0.0)
    turn = components * fitted.scales
    turn = turn[:, np.isfinite(fitted.scales)][:, :COMPONENTS]
    white = _sum_products(vectors, lambda batch: _centred(_matrix(batch, width)[1], n, held) @ turn, turn.shape[1]) / n
    return fitted._replace(identity_error=float(np.abs(white - np.eye(len(white))).max(initial=0.0)))


def whiten(vectors: DataFrame, fitted: Whitening | None, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (the first ``components``) of every vector that counts.

    ``deviation`` adds up the squares of ``n * x - sum`` over the dimensions, exactly.
    """
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = shared.value.n, np.array(shared.value.sums)
        turn = (shared.value.components * shared.value.scales)[:, :components]
        for batch in batches:
            rows, numbers = _matrix(batch, len(sums))
            far = n * numbers.astype(object) - sums.astype(object) if n * float(np.abs(numbers).max(initial=0)) > 2**62 else n * numbers - sums
            if len(sums) * float(np.abs(far).max(initial=0)) ** 2 > 2**62:
                far = far.astype(object)
            white = _centred(numbers, n, sums) @ turn
            held = pa.ListArray.from_arrays(
                pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel(), from_pandas=True)
            )
            deviation = pa.array((far * far).sum(axis=1).tolist(), pa.decimal128(38, 0)) if len(rows) else pa.array([], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), deviation, held], names=["vec_id", "deviation", "whitened"]
            )

    return _listed(vectors, column).mapInArrow(apply, schema)
