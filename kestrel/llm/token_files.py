"""Token ids of a corpus in ORC files that readers can split and prune."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import new_path, stored
from kestrel.llm.tokens import encode_column, vocabulary
from kestrel.sources.tables import read_table


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text",
                      stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Write every document's ids, closed by ``end``, as ORC files in ascending ``key`` order.

    Each row holds the key, ``ids`` (integers, run-length encoded by ORC), ``n_tokens``, the file's
    ``part`` number and ``part_start``, the ids before it in that part. Parts follow each other in key
    order, so a token's place in the corpus follows from the parts' totals alone. Stripes can be read
    in parallel; row indexes and Bloom filters on the key let a search for some documents skip most of
    them. Null texts count as empty, rows with equal keys are ordered by their text, null keys come
    first. An empty table writes files without rows.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, kind), T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, ends in encode_column(batch.column(1), tokenizer, end):
                size = len(ends) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, size), pa.array(np.full(size, part, np.int32)),
                    pa.array(written + ends[:-1]), pa.array(np.diff(ends).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32))),
                ], names=schema.names)
                written += int(ends[-1])

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    (ordered.mapInArrow(encode, schema).write
     .option("orc.stripe.size", stripe_bytes).option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", 0.01)
     .option("compression", "zstd").orc(path))


def _checksums(ids: pa.Array) -> pa.Array:
    ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


ids_crc32 = F.arrow_udf(_checksums, T.LongType())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files with ``start``, the number of ids of all documents before each."""
    rows = spark.read.orc(path)
    totals = stored(rows.groupBy("part").agg(F.sum("n_tokens").alias("__n")), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = totals.select("part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return rows.join(starts, "part").withColumn("start", F.col("__before") + F.col("part_start")).drop("__before")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: each one's place, length and checksum."""
    path = new_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end=2)
    rows = read_token_files(spark, path)
    return rows.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
