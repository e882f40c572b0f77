"""Table access and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables: the session's
    ``spark.checkpoint.dir``, or a folder beside the warehouse's tables when that is unset.
    It is registered with the SparkContext, which creates it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a store, or none when its folder does not exist yet. A store that exists but
    cannot be read is an error, so that nothing is loaded twice."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    storage_root(spark)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's default
    parallelism) before CPU-heavy per-row work. Inputs that already arrive in enough splits
    are returned unchanged, so large tables are not shuffled for this.

    Use it on scans (and filters or projections of them): counting the partitions of a plan
    with a shuffle would run that shuffle first."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
