"""Writers and catalog-style operations: table copies, layouts, partition inventories,
CSV export, series append and JDBC."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _written_rows(df: DataFrame, write) -> int:
    """Write ``df`` with ``write(df)`` and return the row count observed while writing."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def copy_tables(
    spark: SparkSession, tables: dict[str, DataFrame], pattern: str, filters: dict[str, object],
    target_root: str,
) -> DataFrame:
    """Copy each non-empty table whose name matches ``pattern`` (a regular expression),
    applying its row filter if any, to ``<target_root>/<name>``. Returns
    ``(table_name, rows_copied)``; tables without rows before filtering are skipped."""
    out = []
    for name in sorted(tables):
        if not re.match(pattern, name):
            continue
        df = tables[name]
        if df.isEmpty():
            continue
        cond = filters.get(name)
        sel = df.where(cond) if cond is not None else df
        n = _written_rows(sel, lambda d, name=name: d.write.mode("overwrite").parquet(f"{target_root}/{name}"))
        out.append((name, n))
    return spark.createDataFrame(out, "table_name string, rows_copied long")


def write_with_layout(df: DataFrame, path: str, distribute_by: Sequence[str], partition_by: Sequence[str] = (),
                      mode: str = "overwrite") -> None:
    """Write ``df`` hash-distributed on ``distribute_by`` (rows of one key land in one file of
    each partition) and partitioned into folders by ``partition_by``."""
    out = df.repartition(*[F.col(c) for c in [*partition_by, *distribute_by]]).sortWithinPartitions(*distribute_by)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_even_files(df: DataFrame, path: str, files: int) -> DataFrame:
    """Write ``df`` as ``files`` files of nearly equal row counts, whatever the values, and report
    ``(file_no, rows)``. A rerun replaces the table.

    Rows are dealt in turn after a local sort, so a task that is repeated deals them alike and none is lost
    or doubled. Each task starts at another file: counts differ by at most a row for each task.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    held = df.sparkSession.read.schema(df.schema).parquet(path).groupBy(number.alias("file_no")).agg(F.count("*").alias("rows"))
    every = df.sparkSession.range(files).select(F.col("id").cast("int").alias("file_no"))
    return every.join(held, "file_no", "left").select("file_no", F.coalesce("rows", F.lit(0)).alias("rows"))


def partition_inventory(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """File inventory of a partitioned Parquet table: ``(n_partitions, n_files, total_bytes,
    largest_partition)`` where the largest partition has the most bytes (ties: smallest value).
    Sizes come from the listing of files; none is opened."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    files = listed.select(F.col(partition_col).cast("string").alias("part"), F.col("length").alias("size"))
    per_part = files.groupBy("part").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    return per_part.agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.sum("files").alias("n_files"),
        F.sum("bytes").alias("total_bytes"),
        F.min(F.struct(-F.col("bytes"), F.col("part")))["part"].alias("largest_partition"),
    )


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], excluded: Sequence[str], root: str) -> DataFrame:
    """Export each non-excluded, non-empty table to ``<root>/<name>`` as headerless UTF-8 CSV
    with nulls as empty fields and dates as yyyy-MM-dd; a rerun replaces earlier files.
    Returns ``(table_name, status, rows_written)``."""
    out = []
    for name in sorted(tables):
        df = tables[name]
        if name in excluded:
            out.append((name, "excluded", 0))
            continue
        if df.isEmpty():
            out.append((name, "empty", 0))
            continue

        def write(d, name=name):
            (d.write.mode("overwrite").option("header", False).option("nullValue", "").option("emptyValue", "")
             .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{root}/{name}"))

        out.append((name, "exported", _written_rows(df, write)))
    return spark.createDataFrame(out, "table_name string, status string, rows_written long")


def append_series(df: DataFrame, path: str, key: str, date: str) -> None:
    """Append points to a store partitioned by ``key``, each key's rows in date order."""
    df.repartitionByRange(key, date).sortWithinPartitions(key, date).write.mode("append").partitionBy(key).parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table in ``partitions`` parallel ranges of a numeric column.
    Bounds only shape the ranges; every row is read exactly once."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table in batches."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties or {})
