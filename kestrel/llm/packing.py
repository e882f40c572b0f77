"""Packing of documents into training sequences of a fixed length.

How often each piece length occurs is all the plan needs: a histogram of at most ``window`` numbers.
Shallow combinations of lengths that fill a sequence are matched to it by non-negative least squares,
what rounding leaves over is packed greedily, and the pieces then find their sequences by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import stored
from kestrel.llm.tokens import encode_column, vocabulary
from kestrel.sources.tables import read_table

STEP = 16  # lengths are rounded up to multiples of this where combinations are enumerated


def fit_counts(combos: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least squared error of ``combos @ x`` against ``wanted``.

    The active-set method of Lawson and Hanson: the column that helps most joins the solved set,
    columns that would turn negative leave it.
    """
    gram, goal = combos.T @ combos, combos.T @ wanted
    x, used = np.zeros(len(goal)), np.zeros(len(goal), bool)
    for _ in range(3 * len(wanted)):
        gain = np.where(used, -np.inf, goal - gram @ x)
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, goal.max()):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            solved = np.linalg.lstsq(gram[np.ix_(at, at)], goal[at], rcond=None)[0]
            falling = solved <= 0
            if not falling.any():
                break
            old = x[at][falling]
            step = np.min(old / np.maximum(old - solved[falling], 1e-300))
            x[at] += step * (solved - x[at])
            used[at[falling & (x[at] <= 1e-9)]] = False
            x[~used] = 0
        x[at] = solved
    return x


def shallow_combinations(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with one to three lengths, longest first."""
    pairs = [(bins - b, b) for b in range(1, bins // 2 + 1)]
    return [(bins,), *pairs, *((bins - b - c, b, c) for c in range(1, bins // 3 + 1) for b in range(c, (bins - c) // 2 + 1))]


class Plan:
    """Which sequence the pieces of each length go to, by their rank among pieces of that length."""

    def __init__(self, counts: np.ndarray):
        """``counts[n]``: pieces of length ``n``, up to the window's length."""
        self.window, self.left, self.taken = len(counts) - 1, counts.copy(), np.zeros(len(counts), np.int64)
        self.sequences, self.runs = 0, []
        self._fill_by_combination()
        self._fill_greedily()
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 3)
        self.length, self.rank, self.sequence = runs[:, 0], runs[:, 1], runs[:, 2]

    def _take(self, length: int, count: int, sequence: int) -> None:
        self.runs.append((length, int(self.taken[length]), sequence))
        self.taken[length] += count
        self.left[length] -= count

    def _fill_by_combination(self) -> None:
        bins = self.window // STEP
        if self.window % STEP or not self.left.any():
            return
        bin_of = -(-np.arange(self.window + 1) // STEP)
        held = np.bincount(bin_of, self.left, bins + 1).astype(np.int64)
        combos = shallow_combinations(bins)
        matrix = np.zeros((bins, len(combos)))
        for j, combo in enumerate(combos):
            for b in combo:
                matrix[b - 1, j] += 1
        for combo, repeats in zip(combos, np.floor(fit_counts(matrix, held[1:].astype(float)) + 1e-6).astype(np.int64)):
            repeats = int(min(repeats, *(held[b] // combo.count(b) for b in combo)))
            if repeats <= 0:
                continue
            for b in combo:
                held[b] -= repeats
                sequence, open_ = self.sequences, repeats
                for length in range(b * STEP, (b - 1) * STEP, -1):
                    if count := int(min(open_, self.left[length])):
                        self._take(length, count, sequence)
                        sequence, open_ = sequence + count, open_ - count
            self.sequences += repeats

    def _fill_greedily(self) -> None:
        lengths = [int(n) for n in np.flatnonzero(self.left)]
        while lengths:
            room, chosen, used_up = self.window, {}, []
            while at := bisect_right(lengths, room):  # the longest that still fits, as often as it does
                length = lengths[at - 1]
                chosen[length] = min(int(self.left[length]), room // length)
                room -= chosen[length] * length
                if chosen[length] == self.left[length]:
                    used_up.append(lengths.pop(at - 1))
            for length in used_up:
                insort(lengths, length)
            repeats = min(int(self.left[n]) // k for n, k in chosen.items())
            for length, k in chosen.items():
                for _ in range(k):
                    self._take(length, repeats, self.sequences)
            self.sequences += repeats
            lengths = [n for n in lengths if self.left[n]]

    def find(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The sequence of each piece."""
        base = int(self.taken.max(initial=0)) + 1
        at = np.searchsorted(self.length * base + self.rank, length * base + rank, side="right") - 1
        return self.sequence[at] + rank - self.rank[at]


def pack_documents(docs: DataFrame, tokenizer: str, end: int, window: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where every document's ids go: one row for each piece.

    A document is its token ids and ``end``; null texts count as empty, so no document is without a
    piece. Documents longer than ``window`` are cut into whole windows and a rest; others stay whole.
    Returns the key, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, without gaps from 0. Other columns
    take no part. Rows are packed one by one, repeated ones too; an empty table has no pieces.
    """
    fields = [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "__part", "__nth")]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for row, ids, ends in encode_column(batch.column(1), tokenizer, end):
                owner, pieces = [], []
                for i, own in enumerate(np.split(ids, ends[1:-1])):
                    for start in range(0, len(own), window):
                        piece = own[start : start + window]
                        owner.append(row + i)
                        pieces.append((start, len(piece), zlib.crc32(piece), len(own), part, seen[len(piece)]))
                        seen[len(piece)] += 1
                columns = np.array(pieces, np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, columns)], names=schema.names)

    pieces = stored(docs.select(key, text).mapInArrow(cut, schema), "pieces")
    by_part = stored(pieces.groupBy("length", "__part").agg(F.count("*").alias("__n")), "piece-lengths")
    counts = np.zeros(window + 1, np.int64)
    for r in by_part.groupBy("length").agg(F.sum("__n").alias("n")).collect():  # ``window`` rows at most
        counts[r["length"]] = r["n"]
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts))  # a few runs for each length

    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("length", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    find = F.arrow_udf(lambda n, r: pa.array(plan.value.find(n.to_numpy(), r.to_numpy())), T.LongType())
    placed = pieces.join(ranks, ["length", "__part"]).withColumn("sequence_id", find("length", F.col("__before") + F.col("__nth")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "__part", "__nth")
               .rowsBetween(Window.unboundedPreceding, -1))  # the pieces of one sequence
    return placed.select(key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), end=1)
