"""Compression of vectors to short codes: each part of a vector is replaced by the nearest of a few entries.

Codebooks are learned by Lloyd's rounds over integers, so they don't depend on how rows are spread. Each block
of rows keeps a tree of its points for every part, and each codebook gets one too. A round walks both trees
at once: bounds on the distances between two boxes rule out most pairs of nodes. A node for which one entry
remains is assigned whole by its stored sum, and only points in undecided leaves are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import stored
from kestrel.llm.vectors import usable_vectors
from kestrel.operators.passes import combined, matrix, task_count
from kestrel.sources.tables import read_table, spread

BLOCK_ROWS, LEAF = 16384, 32
LARGEST = 1 << 27  # exact distances of up to 128 numbers a part then fit 64 bits


@dataclass
class Level:
    """Nodes of one depth: node ``i`` holds the ordered points ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


class PointTree:
    """Points halved at the middle of their widest side, again and again, down to ``leaf`` points a node."""

    def __init__(self, points: np.ndarray, leaf: int):
        order, bounds, self.levels = np.arange(len(points)), np.array([0, len(points)]), []
        while True:
            held, first = points[order], bounds[:-1]
            low, high = np.minimum.reduceat(held, first), np.maximum.reduceat(held, first)
            self.levels.append(Level(bounds, low, high, np.add.reduceat(held.astype(np.int64), first)))
            if np.diff(bounds).max() <= leaf:
                break
            node = np.repeat(np.arange(len(first)), np.diff(bounds))
            side = (high - low).argmax(1)[node]
            order = order[np.lexsort((held[np.arange(len(held)), side], node))]
            bounds = np.unique(np.concatenate([bounds, (bounds[:-1] + bounds[1:]) // 2]))
        self.order, self.points = order, points[order]

    def children(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The first node below each node of a level, and the one after the last."""
        here, below = self.levels[depth].bounds, self.levels[depth + 1].bounds
        return np.searchsorted(below, here[:-1]), np.searchsorted(below, here[1:])


def _ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range, and which range it is from."""
    size = stop - first
    owner = np.repeat(np.arange(len(first)), size)
    return np.arange(size.sum()) - (np.cumsum(size) - size)[owner] + first[owner], owner


def nearest_entries(tree: PointTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(label of each point, sums, counts)``: points go to the nearest entry, ties to the lower index."""
    labels = np.empty(len(tree.points), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    book = PointTree(entries, 1)
    nodes, depth, open_ = np.array([0]), 0, np.ones((1, 1), bool)  # open_[i, j]: codebook node j may hold nodes[i]'s nearest
    for step in range(max(len(tree.levels), len(book.levels))):
        level, other = tree.levels[depth], book.levels[min(step, len(book.levels) - 1)]
        node, entry = np.nonzero(open_)
        low, high, lowest, highest = level.low[nodes[node]], level.high[nodes[node]], other.low[entry], other.high[entry]
        nearest = (np.maximum(np.maximum(lowest - high, low - highest), 0) ** 2).sum(1)
        farthest = (np.maximum(np.abs(highest - low), np.abs(high - lowest)) ** 2).sum(1)
        best = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(best, node, farthest)
        open_[node, entry] = nearest <= best[node]
        if step >= len(book.levels) - 1:
            _rule_out(open_, level.low[nodes], level.high[nodes], other.low, book.order, farthest, node, entry)
            done = open_.sum(1) == 1
            own = book.order[open_[done].argmax(1)]
            first, stop = level.bounds[nodes[done]], level.bounds[nodes[done] + 1]
            np.add.at(sums, own, level.total[nodes[done]])
            np.add.at(counts, own, stop - first)
            places, owner = _ranges(first, stop)
            labels[places] = own[owner]
            nodes, open_ = nodes[~done], open_[~done]
        if not len(nodes):
            break
        if step < len(book.levels) - 1:
            first, stop = book.children(step)
            open_ = np.repeat(open_, stop - first, axis=1)
        if depth < len(tree.levels) - 1:
            first, stop = tree.children(depth)
            nodes, owner = _ranges(first[nodes], stop[nodes])
            open_, depth = open_[owner], depth + 1
    if len(nodes):
        places, owner = _ranges(tree.levels[-1].bounds[nodes], tree.levels[-1].bounds[nodes + 1])
        points, allowed = tree.points[places].astype(np.int64), np.empty_like(open_)
        allowed[:, book.order] = open_
        away = (entries**2).sum(1) - 2 * points @ entries.T
        own = np.where(allowed[owner], away, np.iinfo(np.int64).max).argmin(1)
        labels[places] = own
        np.add.at(sums, own, points)
        counts += np.bincount(own, minlength=len(entries))
    return labels, sums, counts


def _rule_out(open_: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray, index: np.ndarray,
              farthest: np.ndarray, node: np.ndarray, entry: np.ndarray) -> None:
    """Close entries that no point of a node's box can prefer to the entry of smallest farthest distance."""
    far = np.full(open_.shape, np.iinfo(np.int64).max)
    far[node, entry] = farthest
    rival = far.argmin(1)
    node, entry = np.nonzero(open_)
    apart = entries[entry] - entries[rival[node]]
    length = (entries**2).sum(1)
    gain = length[entry] - length[rival[node]] - 2 * np.maximum(low[node] * apart, high[node] * apart).sum(1)
    worse = (gain > 0) | ((gain == 0) & (index[entry] > index[rival[node]]))
    open_[node[worse], entry[worse]] = False


@dataclass
class Codebooks:
    """``entries[p]``: the entries of part ``p``. ``digest`` is the SHA-256 of all their numbers in order."""

    entries: list[np.ndarray]

    @property
    def digest(self) -> str:
        return hashlib.sha256(",".join(str(v) for part in self.entries for v in part.ravel().tolist()).encode()).hexdigest()


def _blocks(rows: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows of up to ``BLOCK_ROWS`` vectors: their other columns as ``own``, and a tree for each part."""
    others = [c for c in rows.columns if c != vector]
    own = T.ArrayType(T.StructType([rows.schema[c] for c in others]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                waiting += len(batch)
            while waiting >= BLOCK_ROWS or (batch is None and waiting):
                table = pa.Table.from_batches(held).combine_chunks()
                block, rest = table.slice(0, BLOCK_ROWS), table.slice(BLOCK_ROWS)
                held, waiting = rest.to_batches(), len(rest)
                points = matrix(block["x"].combine_chunks()).astype(np.int32)
                trees = [PointTree(p, LEAF) for p in np.array_split(points, parts, axis=1)]
                lists = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block["own"].combine_chunks())
                yield pa.RecordBatch.from_arrays([lists, pa.array([pickle.dumps(trees)], pa.binary())], names=["own", "trees"])

    schema = T.StructType([T.StructField("own", own), T.StructField("trees", T.BinaryType())])
    return rows.select(F.struct(*others).alias("own"), F.col(vector).alias("x")).mapInArrow(build, schema)


def compress(rows: DataFrame, vector: str, width: int, key: str, parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Codes for vectors of ``width`` whole numbers (an array of longs), and the codebooks behind them.

    A vector is cut into ``parts`` equal parts (where that leaves a rest, the first ones are longer by one).
    Codebooks start as the parts of the ``size`` rows with the smallest ``key``, equal keys by vector; fewer
    rows make smaller codebooks. Each round assigns every row and moves the entries to the rounded-down
    mean of their parts; unused ones stay. Adds ``code``, two hexadecimal digits for each part, and ``error``,
    the squared distance to what the code stands for. All rows are coded, repeated ones too. Numbers beyond
    2**27 can't be compared exactly, so vectors with any take no part. An empty table has no codes.
    """
    small = rows.where(F.forall(vector, lambda x: F.abs(x) < LARGEST))
    start = [r[0] for r in small.orderBy(key, vector).select(vector).limit(size).collect()]
    if not start:
        return rows.limit(0).drop(vector).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), Codebooks([])
    books = [p.copy() for p in np.array_split(np.array(start, np.int64), parts, axis=1)]
    blocks = stored(_blocks(small, vector, parts), "point-trees")
    forest = blocks.select("trees")
    tasks = task_count(forest)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        found = 0
        for trees in batch.column(0):
            some = [nearest_entries(t, b)[1:] for t, b in zip(pickle.loads(trees.as_py()), books)]
            found = found + np.concatenate([np.column_stack(x).ravel() for x in some])
        return found

    for _ in range(rounds):
        total, at = combined(forest, totals, tasks, kind="long"), 0
        moved = []
        for book in books:
            own = total[at : at + book.size + len(book)].reshape(len(book), -1)
            at += own.size
            used = own[:, -1:] > 0
            moved.append(np.where(used, own[:, :-1] // np.maximum(own[:, -1:], 1), book))
        books = moved

    digits = np.array([list(f"{i:02x}".encode()) for i in range(256)], np.uint8)
    schema = T.StructType([f for f in rows.schema if f.name != vector] + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, trees = batch.column(0).slice(i, 1).flatten(), pickle.loads(batch.column(1)[i].as_py())
                labels, error = np.empty((len(own), parts), np.int64), np.zeros(len(own), np.int64)
                for p, (tree, book) in enumerate(zip(trees, books)):
                    label = nearest_entries(tree, book)[0]
                    labels[tree.order, p] = label
                    error[tree.order] += ((tree.points - book[label]) ** 2).sum(1)
                text = pa.py_buffer(digits[labels].tobytes())
                codes = pa.StringArray.from_buffers(len(own), pa.py_buffer(np.arange(0, 2 * parts * len(own) + 1, 2 * parts, dtype=np.int32)), text)
                yield pa.RecordBatch.from_arrays([*own.flatten(), codes, pa.array(error)], names=schema.names)

    return blocks.mapInArrow(encode, schema), Codebooks(books)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the grid of 1/4096 as 8 code bytes, with its error and that of its whole label."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    rows, width = usable_vectors(table, "embedding")
    on_grid = F.transform("embedding", lambda x: F.floor(4096 * x))
    coded, books = compress(spread(rows.select("vec_id", "label", on_grid.alias("x"))), "x", width, "vec_id")
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest).alias("codebooks_sha256"))
