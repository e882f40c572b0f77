"""A shuffled copy of a corpus in shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import new_path, stored
from kestrel.sources.tables import read_table

MOST_TASKS = 50_000  # in one shuffle; beyond it a task takes several buckets, one after the other


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17, key: str = "doc_id",
                        text: str = "text", bucket_bytes: int = 16_000_000) -> DataFrame:
    """Write all rows in random order to ``path`` (Parquet, a folder for each shard) and read them back.

    First pass: a seeded hash of key and text scatters the rows evenly over buckets of about
    ``bucket_bytes``. Second pass: each bucket is shuffled in memory (Fisher-Yates) and gets the
    places after the buckets before it; equal runs of places are the shards. Shard sizes so differ by
    one row at most. ``slot`` is the row's place in its shard, without gaps from 0. The same rows and
    seed give the same result, in whatever order rows arrive or tasks are repeated.

    Nulls are rows like others. Rows equal in key and text share a bucket. Columns named ``shard`` or
    ``slot`` are replaced. An empty table writes no shard.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    size = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = size // bucket_bytes + 1
    tag = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    order = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text))
    scattered = rows.withColumns({"__bucket": F.pmod(tag, F.lit(buckets)), "__order": order})

    counts = rows.select(F.pmod(tag, F.lit(buckets)).alias("__bucket")).groupBy("__bucket").agg(F.count("*").alias("n"))
    counts = stored(counts, "bucket-sizes")
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row for each bucket
    starts = counts.select("__bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    total = counts.agg(F.sum("n")).first()[0] or 0

    def shuffle(bucket: pa.Table) -> pa.Table:
        arrived = np.argsort(bucket["__order"].to_numpy(), kind="stable")
        rng = np.random.default_rng([seed, bucket["__bucket"][0].as_py()])
        mixed = bucket.take(pa.array(arrived[rng.permutation(len(arrived))]))
        return mixed.drop(["__order"]).append_column("__place", pa.array(np.arange(len(arrived))))

    schema = scattered.drop("__order").withColumn("__place", F.lit(0).cast("long")).schema
    # a fixed number of tasks, so that small partitions aren't merged into few large ones
    scattered = scattered.repartition(min(buckets, MOST_TASKS), "__bucket")
    placed = scattered.groupBy("__bucket").applyInArrow(shuffle, schema).join(starts, "__bucket")
    placed = placed.withColumn("__at", F.col("__start") + F.col("__place"))
    shard = F.expr(f"__at * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {max(1, total)} + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__at") - first)
    placed = placed.select(*rows.columns, "slot", "shard")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards, read back: each one's place, size and checksum."""
    written = shuffle_into_shards(read_table(spark, data_dir, "documents"), new_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
