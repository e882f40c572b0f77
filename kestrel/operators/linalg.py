"""Dense moments of feature columns: sums and Gram matrices, added up over all rows in one pass
(model-sized: d x d numbers)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.passes import combined, matrix


def moments(df: DataFrame, x: Sequence[str] | str, center: Sequence[float] | None = None,
            weight: str | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sum_x, XᵀX)`` over rows, with ``x`` either numeric columns or one array column.

    With ``center`` the moments are of ``x - center`` (two-pass centring keeps precision).
    """
    cols = [x] if isinstance(x, str) else list(x)
    middle = 0.0 if center is None else np.asarray(center, dtype=float)

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        if pa.types.is_list(batch.schema.field(0).type):
            m = matrix(batch.column(0)).astype(float)
        else:
            m = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        m = m - middle
        return np.concatenate([[len(m)], m.sum(axis=0), (m.T @ m).ravel()])

    total = combined(df.select(*cols), measure)
    if total is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    d = round(math.sqrt(len(total) - 0.75) - 0.5)  # 1 + d + d * d numbers
    return int(total[0]), total[1 : d + 1], total[d + 1 :].reshape(d, d)


def dot(arr: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a constant vector."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def sq_dist(arr: Column, point: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a constant point."""
    p = F.array(*[F.lit(float(v)) for v in point])
    return F.aggregate(F.zip_with(arr, p, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
