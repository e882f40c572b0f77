"""Catalog jobs over the landed tables: filtered copies, layout writes and CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources import stores
from kestrel.sources.tables import fresh_path, read_table
from kestrel.functions import wall_clock

# The twelve landed tables of the warehouse.
LANDED = ("bars", "holders", "products", "nav_points", "host_metrics", "table_events", "query_log",
          "org_units", "org_master", "viewers", "ratings", "mail_fields")
COPY_PATTERN = r"^[hn]"
EXPORT_CANDIDATES = ("bars", "holders", "products", "org_units", "org_master", "viewers")
EXPORT_EXCLUDED = ("org_master",)


def copy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landed tables whose names start with 'h' or 'n', with their row filters."""
    tables = {t: read_table(spark, data_dir, t) for t in LANDED}
    filters = {
        "host_metrics": F.col("ctime") < wall_clock(dt.datetime(2024, 6, 3, 12, 0, 0)),
        "nav_points": F.col("rpt_date") >= F.lit(dt.date(2099, 1, 1)),
    }
    return stores.copy_tables(spark, tables, COPY_PATTERN, filters, fresh_path(spark, "copies"))


def write_with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holder lists distributed by code and partitioned by report date; rows per date."""
    path = fresh_path(spark, "holders-layout")
    stores.write_with_layout(read_table(spark, data_dir, "holders"), path, ["code"], ["stat_date"])
    return spark.read.parquet(path).groupBy("stat_date").agg(F.count(F.lit(1)).alias("rows"))


def write_even_layout(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """The statement log written as eight even files, whoever wrote the statements; rows of each file."""
    return stores.write_even_files(read_table(spark, data_dir, "query_log"), fresh_path(spark, "even-log"), files)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selected tables (and the empty pre-2000 holder table) to headerless CSV."""
    tables = {t: read_table(spark, data_dir, t) for t in EXPORT_CANDIDATES}
    tables["holders_old"] = tables["holders"].where(F.col("stat_date") < F.lit(dt.date(2000, 1, 1)))
    return stores.export_csv(spark, tables, EXPORT_EXCLUDED, fresh_path(spark, "export"))


COPY_TABLES_SQL = """SELECT 'holders' AS table_name, count(*) AS rows_copied FROM holders HAVING (SELECT count(*) FROM holders) > 0
UNION ALL SELECT 'host_metrics', count(*) FILTER (WHERE ctime < TIMESTAMP '2024-06-03 12:00:00') FROM host_metrics
  HAVING count(*) > 0
UNION ALL SELECT 'nav_points', count(*) FILTER (WHERE rpt_date >= DATE '2099-01-01') FROM nav_points HAVING count(*) > 0"""

WRITE_WITH_LAYOUT_SQL = "SELECT stat_date, count(*) AS rows FROM holders GROUP BY stat_date"

EXPORT_CSV_SQL = """SELECT 'bars' AS table_name, CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END AS status, count(*) AS rows_written FROM bars
UNION ALL SELECT 'holders', CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END, count(*) FROM holders
UNION ALL SELECT 'products', CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END, count(*) FROM products
UNION ALL SELECT 'org_units', CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END, count(*) FROM org_units
UNION ALL SELECT 'org_master', 'excluded', 0
UNION ALL SELECT 'viewers', CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END, count(*) FROM viewers
UNION ALL SELECT 'holders_old', CASE WHEN count(*) > 0 THEN 'exported' ELSE 'empty' END, count(*) FROM holders
  WHERE stat_date < DATE '2000-01-01'"""
