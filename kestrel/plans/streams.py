"""Streaming jobs run to completion over the landed tables.

Each job streams its table from storage with ``availableNow`` (a restart with the same
checkpoint would resume from the recorded offsets), then returns the sink's table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import series as S
from kestrel.plans import mail
from kestrel.sources.tables import fresh_path, read_table
from kestrel.streaming import jobs

MAIL_INITIAL_MARK = dt.datetime(2024, 6, 30, 23, 59, 59)


def table_source(data_dir: str, name: str) -> str:
    """Where a stream reads table ``name``, which can be one file or a folder of files: a file stream takes a
    folder or a pattern, and this pattern fits both."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_nav_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scraped points into the store, accepting each (code, date) once."""
    work = fresh_path(spark, "nav-ingest")
    _run(jobs.nav_ingest(spark, table_source(data_dir, "nav_points"), f"{work}/store", f"{work}/checkpoint"))
    return spark.read.schema(jobs.ACCEPTED_SCHEMA).parquet(f"{work}/store")


def stream_compound_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream income points of revenue products and compound them to NAV across batches."""
    work = fresh_path(spark, "nav-compound")
    revenue = S.product_types(read_table(spark, data_dir, "products")).where(F.col("value_type") == "revenue")
    _run(jobs.compound_nav(spark, table_source(data_dir, "nav_points"), revenue, f"{work}/nav", f"{work}/checkpoint"))
    return spark.read.schema(jobs.COMPOUNDED_SCHEMA).parquet(f"{work}/nav")


def stream_mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scraped mail fields into the mailbox: new messages after the initial mark, once."""
    work = fresh_path(spark, "mail-ingest")
    _run(jobs.mail_ingest(spark, table_source(data_dir, "mail_fields"), f"{work}/mailbox", f"{work}/marks",
                          f"{work}/checkpoint", MAIL_INITIAL_MARK))
    return spark.read.parquet(f"{work}/mailbox").drop("batch")


def stream_trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host CPU over trailing 300-second windows every 5 seconds, from the metrics stream."""
    work = fresh_path(spark, "trailing")
    folders = (table_source(data_dir, "host_metrics"), f"{work}/endings", f"{work}/sink", f"{work}/checkpoint")
    _run(jobs.trailing_metrics(spark, *folders))
    jobs.finish_windows(spark, f"{work}/endings")
    _run(jobs.trailing_metrics(spark, *folders))
    return spark.read.schema(jobs.WINDOW_SCHEMA).parquet(f"{work}/sink")


def stream_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster load summary for every 5-second tick of the metrics stream."""
    work = fresh_path(spark, "cluster-load")
    roles = jobs.host_roles(read_table(spark, data_dir, "host_metrics"))
    _run(jobs.cluster_load(spark, table_source(data_dir, "host_metrics"), roles, f"{work}/sink", f"{work}/checkpoint"))
    return jobs.cluster_load_view(spark, f"{work}/sink")


_ACCEPTED = """v AS (SELECT * FROM nav_points WHERE value IS NOT NULL),
g AS (SELECT code, fetched_at, max(rpt_date) AS md FROM v GROUP BY 1, 2),
m AS (SELECT code, fetched_at, max(md) OVER (PARTITION BY code ORDER BY fetched_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM g),
a AS (SELECT v.* FROM v JOIN m ON v.code = m.code AND v.fetched_at = m.fetched_at WHERE m.mark IS NULL OR v.rpt_date > m.mark),
acc AS (SELECT code, rpt_date, value, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY code, rpt_date ORDER BY value DESC, fetched_at DESC) AS rn FROM a) WHERE rn = 1)"""

STREAM_NAV_INGEST_SQL = f"WITH {_ACCEPTED} SELECT code, rpt_date, value, fetched_at FROM acc"

STREAM_COMPOUND_NAV_SQL = f"""WITH {_ACCEPTED},
types AS (SELECT code, CASE WHEN bool_or(value_type = 'net_value') THEN 'net_value' ELSE 'revenue' END AS t FROM products GROUP BY code)
SELECT acc.code, rpt_date, value AS income,
  exp(sum(ln(1 + value / 10000)) OVER (PARTITION BY acc.code ORDER BY rpt_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS nav
FROM acc JOIN types ON acc.code = types.code WHERE types.t = 'revenue'"""

STREAM_TRAILING_METRICS_SQL = """WITH d AS (SELECT DISTINCT * FROM host_metrics),
w AS (SELECT d.*, time_bucket(INTERVAL 5 SECOND, ctime) - INTERVAL (k * 5) SECOND AS ws FROM d, (SELECT unnest(range(0, 60)) AS k) t)
SELECT hostname, ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, count(*) AS n, avg(cpu_user) AS avg_cpu,
       max(cpu_user) AS peak_cpu, min(ctime) AS first_ctime, max(ctime) AS last_ctime
FROM w GROUP BY hostname, ws"""

STREAM_CLUSTER_LOAD_SQL = """WITH h AS (SELECT time_bucket(INTERVAL 5 SECOND, ctime) AS window_start, hostname, max(cpu_user) AS cpu
           FROM host_metrics GROUP BY 1, 2)
SELECT window_start, max(cpu) FILTER (WHERE hostname = 'cdw') AS coord_cpu,
  avg(cpu) FILTER (WHERE hostname <> 'cdw') AS worker_avg_cpu, count(*) FILTER (WHERE hostname <> 'cdw') AS n_workers,
  map_from_entries(coalesce(list((hostname, cpu)) FILTER (WHERE hostname <> 'cdw'), [])) AS worker_cpu
FROM h GROUP BY window_start"""


STREAM_MAIL_INGEST_SQL = f"""WITH n AS ({mail.NORMALIZE_MESSAGES_SQL})
SELECT * FROM n WHERE receive_time > TIMESTAMP '2024-06-30 23:59:59'"""
