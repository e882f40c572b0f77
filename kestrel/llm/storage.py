"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import storage_root


def new_path(spark: SparkSession, label: str) -> str:
    """An unused location under ``spark.checkpoint.dir``."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The frame written as Parquet and read back: later steps neither repeat its work nor
    depend on the executors that did it."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
