"""Whitening: vectors turned and scaled so that their coordinates are uncorrelated with variance 1.

The leading directions of the covariance come from subspace iteration. Every step multiplies a narrow block
of directions by the covariance in one pass over the rows, so no task and no driver holds more than the
block. A Chebyshev polynomial of such products damps the directions that aren't wanted; orthogonalising and
solving the small projected problem (QR and Rayleigh-Ritz) then sharpens the others, until their residuals
show that they are eigenvectors to double precision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import stored
from kestrel.llm.vectors import usable_vectors
from kestrel.operators.passes import combined, matrix, task_count
from kestrel.sources.tables import read_table, spread

DEGREE, SHARP, ENOUGH = 10, 1e-15, 1e-12  # products in a filter; residuals, as shares of the largest eigenvalue


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, edge: float, top: float) -> np.ndarray:
    """A polynomial of the covariance applied to ``block``: small for eigenvalues in [0, edge], growing fast
    above. ``product`` is the covariance times ``block``; values are scaled to stay near 1 at ``top``."""
    half = edge / 2
    first = half / (top - half)
    scale, last, now = first, block, (product - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * last
        scale = following
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)`` of the ``wanted`` largest eigenvalues, falling, of a symmetric matrix without
    negative ones that is known only by its product ``times(block)``.

    The block is half as wide again as asked for. It widens when a filter gains little, as between
    nearly equal eigenvalues; once it spans the whole space, the projected problem is the full one.
    """
    rng, size, before = np.random.default_rng(seed), min(width, wanted + max(8, wanted // 2)), np.inf
    block = np.linalg.qr(rng.normal(size=(width, size)))[0]
    while True:
        product = times(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        left = np.linalg.norm(product - block * values, axis=0)[:wanted].max(initial=0)
        if left <= SHARP * values[0] or (left > before / 4 and (left <= ENOUGH * values[0] or size == width)):
            return values[:wanted], block[:, :wanted]
        if size < width:
            slow, before = left > before / 10, left
            if values[-1] > 0:
                block = _filtered(times, block, product, values[-1], values[0])
            if slow:
                block = np.column_stack([block, rng.normal(size=(width, min(size, width - size)))])
                size = block.shape[1]
        else:
            before = left
        block = np.linalg.qr(block)[0]


@dataclass
class Whitening:
    """``vectors``: a unit eigenvector of the covariance in each column, by falling ``values``. ``sums`` are
    the totals of the ``n`` fitted rows, ``trace`` the whole variance, and ``identity_error`` the largest
    entry by which the covariance of the whitened rows was measured to differ from the identity."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean. Whole numbers lose its whole part exactly, so large ones keep their digits."""
        if x.dtype.kind != "i":
            return x - self.sums / self.n
        base = self.sums // self.n
        return (x - base) - (self.sums - base * self.n) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def column(self, vector: str) -> Column:
        """The whitened vector as a column, one number for each component."""
        def whitened(x: pa.Array) -> pa.Array:
            y, size = self.whiten(matrix(x)), len(self.values)
            return pa.ListArray.from_arrays(pa.array(np.arange(0, len(x) * size + 1, max(size, 1)), pa.int32()), pa.array(y.ravel())) if size else pa.array([[]] * len(x), pa.list_(pa.float64()))

        return F.arrow_udf(whitened, T.ArrayType(T.DoubleType()))(vector)


def fit_whitening(rows: DataFrame, vector: str, width: int, components: int = 32) -> Whitening | None:
    """Up to ``components`` whitened coordinates for all of ``rows``, whose vectors have ``width`` finite
    numbers, as doubles or longs. None without rows.

    Directions in which the rows don't differ cannot be scaled to variance 1 and are left out, so fewer
    components can come out, or none where all rows are equal. Every row counts, repeated ones too.
    Store or cache ``rows``: they are read once for each product.
    """
    tasks, whole = task_count(rows), isinstance(rows.schema[vector].dataType.elementType, T.LongType)

    def over_rows(measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray | None:
        return combined(rows.select(vector), lambda batch: measure(matrix(batch.column(0))).ravel(), tasks, kind=kind)

    totals = over_rows(lambda x: np.append(x.sum(0), x.dtype.type(len(x))), "long" if whole else "double")
    if totals is None:
        return None
    fit = Whitening(int(totals[-1]), totals[:-1], 0.0, np.zeros(0), np.zeros((width, 0)))
    fit.trace = float(over_rows(lambda x: (fit.centred(x) ** 2).sum(keepdims=True))[0]) / fit.n
    if not fit.trace:
        return fit

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            y = fit.centred(x)
            return y.T @ (y @ block)

        return over_rows(product).reshape(block.shape) / fit.n

    values, vectors = leading_eigenvectors(times, width, min(width, components))
    real = values > width * ENOUGH * values[0]
    fit.values, fit.vectors = values[real], vectors[:, real]

    def covariance(x: np.ndarray) -> np.ndarray:
        y = fit.whiten(x)
        return y.T @ y

    size = len(fit.values)
    fit.identity_error = float(np.abs(over_rows(covariance).reshape(size, size) / fit.n - np.eye(size)).max())
    return fit


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the grid of 1/64, whitened: a row for each of up to 32 components.

    ``deviation`` is the exact sum of squares of ``n * x - sum``, null where it exceeds a long. An empty
    table, or one whose vectors are all equal, has no components and so no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows, width = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c) + 1_000_000)
    grid = stored(spread(rows.select("vec_id", on_grid.alias("x"))), "grid-vectors")
    fit = fit_whitening(grid, "x", width)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], schema)

    def deviations(x: pa.Array) -> pa.Array:
        apart = fit.n * matrix(x) - fit.sums
        return pa.array((apart * apart).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= 2.0**63)

    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.values])
    parts = grid.select("vec_id", F.arrow_udf(deviations, T.LongType())("x").alias("deviation"), F.posexplode(fit.column("x")).alias("at", "whitened"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
