"""Passes over all rows that end in one small vector, such as a gradient or a cluster's sums.

Each task adds up its own batches, and where there are many tasks their vectors are merged on the
cluster, level by level. The driver receives at most ``FAN_IN`` vectors, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64


def matrix(column: pa.Array) -> np.ndarray:
    """An array column whose lists have one length, as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def task_count(df: DataFrame) -> int:
    """How many tasks read ``df``; meant for cached frames and scans."""
    return df.rdd.getNumPartitions()


def combined(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], tasks: int | None = None,
             combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add, kind: str = "double") -> np.ndarray | None:
    """``measure`` of every batch, combined element by element; None without rows.

    Vectors are combined in the order of their tasks, so a repeated pass over the same partitions gives
    the same digits. ``kind`` is ``double`` or ``long``; sums of the latter are exact. Pass ``tasks``
    where many passes read one frame.
    """
    schema, tasks = f"task long, v array<{kind}>", tasks or task_count(df)

    def rows(task: int, total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            values = pa.array(total, pa.int64() if kind == "long" else pa.float64())
            lists = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int64()), lists], names=["task", "v"])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else combine(total, part)
        yield from rows(TaskContext.get().partitionId(), total)

    def merge(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("task").combine_chunks()
        return pa.Table.from_batches(rows(key[0].as_py(), combine.reduce(matrix(group["v"].chunk(0)))))

    parts = df.mapInArrow(local, schema)
    while tasks > FAN_IN:
        parts = parts.groupBy(F.floor(F.col("task") / FAN_IN).alias("next")).applyInArrow(merge, schema)
        tasks = -(-tasks // FAN_IN)
    found = sorted(parts.collect(), key=lambda r: r["task"])
    return combine.reduce([np.asarray(r["v"]) for r in found]) if found else None
