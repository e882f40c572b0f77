"""Approximate nearest neighbours by search in a pruned graph.

Rows are dealt into shards of bounded size. Each shard links its vectors into a directed graph: a greedy
search proposes neighbours for each vector, and pruning keeps those that aren't much nearer to a kept one,
so that edges point in different directions. A beam search then answers every query in every shard: the
stored graphs pass one after another through tasks that each hold a bounded block of queries and the best
found for them so far.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.vectors import usable_vectors
from kestrel.operators.passes import matrix
from kestrel.sources.tables import read_table

DEGREE, BEAM, QUERY_BEAM, SLACK, EXPAND = 24, 48, 160, 1.2, 4
LANES = 8  # tasks that share the shards for one block of queries


def _distances(points: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its own row of points."""
    found = points[at]
    return np.einsum("bcd,bcd->bc", found, found) - 2 * np.einsum("bcd,bd->bc", found, queries) + (queries**2).sum(1)[:, None]


class PrunedGraph:
    """A graph over distinct vectors; ``edges`` has ``DEGREE`` neighbours a row, -1 where there are fewer."""

    def __init__(self, points: np.ndarray, seed: int = 5, batch: int = 256):
        rng, n = np.random.default_rng(seed), len(points)
        self.points, self.edges = points, rng.integers(0, n, (n, DEGREE))
        self.entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
        for slack in (1.0, SLACK):
            for some in np.array_split(rng.permutation(n), -(-n // batch)):
                seen, _ = self.search(points[some], BEAM)
                self.edges[some] = self._prune(some, np.concatenate([seen, self.edges[some]], 1), slack)
                self._link_back(some, slack)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points met on the way from the entry, ``(ids, squared distances)``, nearest first."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        ids = np.full((n, beam), -1)
        ids[:, 0] = self.entry
        near = np.full((n, beam), np.inf)
        near[:, :1] = _distances(self.points, ids[:, :1], queries)
        done, met = np.zeros((n, beam), bool), np.zeros((n, len(self.points) + 1), bool)
        met[:, [self.entry, -1]] = True
        while True:
            waiting = np.where(done | (ids < 0), np.inf, near)
            pick = np.argsort(waiting, 1)[:, :EXPAND]
            fresh = np.isfinite(np.take_along_axis(waiting, pick, 1))
            if not fresh.any():
                return ids, near
            done[rows, pick] = True
            new = np.where(fresh[:, :, None], self.edges[ids[rows, pick]], -1).reshape(n, -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[met[rows, new]] = -1
            met[rows, new] = True
            far = np.where(new < 0, np.inf, _distances(self.points, new, queries))
            ids, near, done = np.concatenate([ids, new], 1), np.concatenate([near, far], 1), np.concatenate([done, new < 0], 1)
            best = np.argsort(near, 1, kind="stable")[:, :beam]
            ids, near, done = ids[rows, best], near[rows, best], done[rows, best]

    def _prune(self, own: np.ndarray, others: np.ndarray, slack: float) -> np.ndarray:
        """The nearest of each row's candidates, then the nearest of those not ``slack`` times nearer to a
        chosen one than to the row's own point, and so on."""
        others = np.sort(np.where(others == own[:, None], -1, others), 1)
        others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
        away = np.where(others < 0, np.inf, _distances(self.points, others, self.points[own]))
        found = self.points[others]
        length = (found**2).sum(2)
        between = length[:, :, None] + length[:, None, :] - 2 * found @ found.transpose(0, 2, 1)
        kept, rows, left = np.full((len(own), DEGREE), -1), np.arange(len(own)), away.copy()
        for j in range(DEGREE):
            pick = left.argmin(1)
            some = np.isfinite(left[rows, pick])
            if not some.any():
                break
            kept[some, j] = others[rows, pick][some]
            left[slack**2 * between[rows, pick] <= away] = np.inf
            left[rows, pick] = np.inf
        return kept

    def _link_back(self, own: np.ndarray, slack: float) -> None:
        """Offer each new edge to its other end."""
        source, target = np.repeat(own, DEGREE), self.edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, (ends, first, count) = source[order], np.unique(target[order], return_index=True, return_counts=True)
        for some in np.array_split(np.arange(len(ends)), -(-len(ends) // 256)) if len(ends) else []:
            offered = np.full((len(some), count[some].max()), -1)
            for i, k in enumerate(some):
                offered[i, : count[k]] = source[first[k] : first[k] + count[k]]
            self.edges[ends[some]] = self._prune(ends[some], np.concatenate([self.edges[ends[some]], offered], 1), slack)


class Shard:
    """A graph over the different vectors of some rows, and the keys of the rows behind each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points, own = np.unique(vectors, axis=0, return_inverse=True)
        own, self.ids = np.unique(np.column_stack([own.ravel(), ids]), axis=0).T  # repeated rows count once
        self.first = np.searchsorted(own, np.arange(len(points) + 1))
        # a further coordinate gives all vectors one length; the nearest are then those of largest product
        length = (points**2).sum(1)
        self.points = points
        self.graph = PrunedGraph(np.column_stack([points, np.sqrt(np.maximum(0, length.max() - length))]).astype(np.float32))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, inner products)`` of the ``k`` best rows found for each query, its own left out; where
        there are fewer, the product is minus infinity."""
        ids, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf)
        for some in np.array_split(np.arange(len(queries)), -(-len(queries) // 256)):
            near, _ = self.graph.search(np.column_stack([queries[some], np.zeros(len(some))]).astype(np.float32), max(QUERY_BEAM, 2 * k))
            score = np.where(near < 0, -np.inf, np.einsum("bcd,bd->bc", self.points[near], queries[some]))
            for i, q in enumerate(some):
                best = np.argsort(-score[i], kind="stable")[: k + 1]
                best = best[np.isfinite(score[i][best])]
                start = self.first[near[i][best]]
                size = np.minimum(self.first[near[i][best] + 1] - start, k + 1)
                row = self.ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
                value = np.repeat(score[i][best], size)
                row, value = row[row != query_ids[q]], value[row != query_ids[q]]
                top = np.lexsort((row, -value))[:k]
                ids[q, : len(top)], scores[q, : len(top)] = row[top], value[top]
        return ids, scores


def nearest(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            shard_rows: int = 10_000, block_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, key, score)``: for each query row the ``k`` rows of largest inner product found.

    Nearest first, ties to the smaller key; ``score`` is exact, in double precision. A query's own key is no
    candidate. Null keys, and vectors that are null, zero, of a rarer length, or hold a null or non-finite
    number take no part. Every row is indexed, and every query is searched in each shard.

    Rows equal in key and vector count once; where query rows of one key differ, the smallest vector is
    searched. An empty table, or one without queries, gives no rows; further columns are ignored. A shard
    holds about ``shard_rows`` rows and a task one shard and ``block_rows`` queries, whatever the table's size.
    """
    usable, _ = usable_vectors(rows.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")), "v")
    usable = usable.where(F.col("id").isNotNull() & F.exists("v", lambda x: x != 0))
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("q").alias("queries")).first()
    shards, blocks = LANES * max(1, -(-sizes["rows"] // (LANES * shard_rows))), max(1, -(-sizes["queries"] // block_rows))

    def index(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        shard = Shard(group["id"].to_numpy(), matrix(group["v"].chunk(0)))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "held": pa.array([pickle.dumps(shard)], pa.binary())})

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        held = pickle.dumps((group["id"].to_numpy(), matrix(group["v"].chunk(0))))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "held": pa.array([held], pa.binary())})

    dealt = usable.select("id", "v", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int").alias("shard"))
    graphs = stored(dealt.repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(index, "shard int, held binary"), "graphs")
    asked = usable.where("q").groupBy("id").agg(F.min("v").alias("v")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    queries = stored(asked.groupBy("block").applyInArrow(pack, "block int, held binary"), "queries")

    # each lane of a block gets the queries, then its shards
    every_lane, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (LANES, blocks))
    turns = queries.select("block", every_lane.alias("lane"), F.lit(-1).alias("shard"), "held").unionByName(
        graphs.select(every_block.alias("block"), (F.col("shard") % LANES).alias("lane"), "shard", "held"))
    place = F.col("block") * LANES + F.col("lane")
    turns = turns.withColumn("place", place).repartitionByRange(LANES * blocks, "place").sortWithinPartitions("place", "shard")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, ids, scores = None, None, None, None

        def found() -> Iterator[pa.RecordBatch]:
            if query_ids is not None:
                real = np.isfinite(scores)
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(query_ids, real.sum(1)), "id": ids[real], "score": scores[real]})

        for batch in batches:
            for shard, held in zip(batch.column("shard").to_pylist(), batch.column("held")):
                if shard < 0:
                    yield from found()
                    query_ids, vectors = pickle.loads(held.as_py())
                    ids, scores = np.zeros((len(query_ids), 0), np.int64), np.zeros((len(query_ids), 0))
                elif query_ids is not None:
                    more = pickle.loads(held.as_py()).best(query_ids, vectors, k)
                    ids, scores = np.hstack([ids, more[0]]), np.hstack([scores, more[1]])
                    top = np.lexsort((ids, -scores))[:, :k]
                    ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
        yield from found()

    found = turns.select("shard", "held").mapInArrow(answer, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # k rows from each lane at most
    ranked = stored(found, "found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
