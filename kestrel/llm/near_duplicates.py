"""Groups of nearly equal documents.

Each document's set of word shingles gets a fast similarity sketch: rounds of hashing drop every shingle
into one of the sketch's bins until all are filled, and each bin keeps its least value. Two sets agree in
a bin as often as they are similar, with concentration as if the bins were independent. Bands of bins
propose groups, and within these the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored
from kestrel.llm.words import mix, shingles_of, text_chunks, words_of
from kestrel.sources.tables import read_table

BANDS, BINS = 30, 6  # two sets of similarity 0.85 share no band once in a million times, of 0.8 once in 10,000
BLOCK = 256
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(value, first)``: the distinct shingles of each text, ascending, and where each text's begin."""
    text, value = shingles_of(words_of(data, bounds, lower=True), size)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(bounds)))


def sketches_of(value: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set. Round i writes values that start with i, so that later
    rounds only fill what is still empty; from round ``bins`` on each round fills one given bin."""
    sizes, texts = np.diff(first), len(first) - 1
    owner, least = np.repeat(np.arange(texts), sizes), np.full(texts * bins, _EMPTY)
    for i in range(2 * bins):
        h = mix(value + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64))
        at = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if i < bins else i - bins
        np.minimum.at(least, owner * bins + at, h >> np.uint64(16) | np.uint64(i << 48))
        open_ = (least.reshape(texts, bins) == _EMPTY).any(1)[owner]
        if not open_.any():
            break
        owner, value = owner[open_], value[open_]
    return least.reshape(texts, bins)


def set_names(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, whatever text it comes from."""
    sums = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _describe(size: int):
    names = ["id", "n_shingles", "node", "bands"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                value, first = shingle_sets(data, bounds, size)
                n, node = np.diff(first), set_names(value, first)
                sketch = sketches_of(value, first, BANDS * BINS).reshape(len(n), BANDS, BINS)
                key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(n), 1))
                for j in range(BINS):
                    key = mix(key + sketch[:, :, j] * np.uint64(2 * j + 3))
                key = key[n > 0].view(np.int64).ravel()
                ends = np.cumsum(np.concatenate([[0], np.where(n > 0, BANDS, 0)])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(n)), pa.array(n), pa.array(node, mask=n == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(key))], names=names)

    return describe


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(0)):
                value, first = shingle_sets(data, bounds, size)
                held = pa.array([value[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                found = pa.RecordBatch.from_arrays([*(c.slice(row, len(bounds) - 1) for c in batch.columns[1:]), held],
                                                   names=["node", "grp", "members", "held"])
                # rows that share a key can have different texts: each set takes its own only
                yield found.filter(pa.array(found["node"].to_numpy() == set_names(value, first)))
    return sets


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with, over links of sets whose intersection makes up
    ``percent`` of their union or more. Intersections are counted in full, some shingles at a time."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    shingle, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = np.flatnonzero(np.bincount(column, minlength=len(shingle)) > 1)
    place = np.full(len(shingle), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n), np.float64)
    step = max(64, 2_000_000 // n)
    for start in range(0, len(shared), step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((n, min(step, len(shared) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    np.fill_diagonal(both, sizes)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root[None, :], n).min(1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    A text's set holds its distinct runs of ``size`` words, A-Z lower-cased; a text with fewer words gives
    its whole sequence as one. Texts are linked if ``100 * intersection >= percent * union``.
    ``component_id`` is the smallest key that can be reached over links, and ``kept`` marks the row that
    has it. Null texts and texts without words have an empty set and no links. A row without a key is
    linked with rows of an equal set only. Of rows that share the smallest key each is kept.

    Equal sets are one node, however many documents share them. A proposed group of more than ``BLOCK``
    nodes is compared block against block, so no task holds more than two blocks; its cost then grows
    with the square of its different sets.
    """
    fields = [T.StructField("id", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
              T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    described = stored(docs.select(key, text).mapInArrow(_describe(size), T.StructType(fields)), "sketches")
    nodes = stored(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("least"), F.any_value("bands").alias("bands")), "sets")

    rows = nodes.select("node", F.explode("bands").alias("band"))
    leaders = rows.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    proposed = connected_components(rows.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    proposed = stored(proposed.withColumnRenamed("component", "grp"), "proposed")
    members = proposed.join(proposed.groupBy("grp").agg(F.count("*").alias("members")), "grp").join(nodes.select("node", "least"), "node")

    texts = docs.select(F.col(key).alias("least"), F.col(text).alias("text")).join(members, "least").select("text", "node", "grp", "members")
    held = texts.mapInArrow(_sets(size), "node long, grp long, members long, held binary")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    held = held.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    held = held.select("node", "held", "grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(block: pa.Table) -> pa.Table:
        node = block["node"].to_numpy()
        root = linked_rows([np.frombuffer(x.as_buffer(), np.uint64) for c in block["held"].chunks for x in c], percent)
        return pa.table({"a": node, "b": node[root]})

    links = held.groupBy("grp", "low", "high").applyInArrow(link, "a long, b long")
    found = connected_components(links).join(nodes.select("node", "least"), "node")
    smallest = found.groupBy("component").agg(F.min("least").alias("smallest"))
    component = stored(found.join(smallest, "component").select("node", "smallest"), "components")
    names = nodes.select("node", "least").join(component, "node", "left").select("node", F.coalesce("smallest", "least").alias("component_id"))
    named = described.drop("bands").join(names, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return named.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are similar to 85 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
