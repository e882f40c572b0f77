"""NAV jobs over the product watch list and scraped value points.

Chain: clean the scraped points (latest fetch wins) -> compound income products to
NAV -> fill calendar gaps by interpolation -> rebase at trailing horizons ->
compare with simple-interest benchmark lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import series as S
from kestrel.sources import schemas
from kestrel.sources.stores import append_series
from kestrel.sources.tables import fresh_path, read_store, read_table

AS_OF = dt.date(2025, 1, 1)
STORE_CUTOFF = dt.date(2024, 6, 30)


def nav_series(products: DataFrame, points: DataFrame, min_share: int = 30) -> DataFrame:
    """Daily NAV per watched code: net-value codes as given, revenue codes compounded,
    calendar gaps filled. Columns ``code, rpt_date, nav, filled``."""
    types = S.product_types(products, min_share).where("watched").select("code", "value_type")
    clean = S.clean_points(points).join(types, "code")
    net = clean.where(F.col("value_type") == "net_value").select("code", "rpt_date", F.col("value").alias("nav"))
    rev = S.compound_income(
        clean.where(F.col("value_type") == "revenue").select("code", "rpt_date", F.col("value").alias("income"))
    ).select("code", "rpt_date", "nav")
    return S.fill_daily_gaps(net.unionByName(rev), value="nav")


def nav_report_frame(products: DataFrame, points: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebased NAV report: one row per (code, horizon, rpt_date) from ``as_of - horizon`` on."""
    daily = nav_series(products, points)
    return S.rebase_trailing(daily.drop("filled"), as_of, value="nav", before_as_of=False).select(
        "code", "horizon", "rpt_date", "nav", "rebased"
    )


def nav_drawdown(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Largest peak-to-trough fall of each watched product's daily NAV within each trailing
    horizon: ``max_drawdown = min(nav / running peak - 1)`` over the horizon's days, with the
    day it is reached (ties: earliest) and the horizon's final NAV relative to its peak."""
    from kestrel.operators.scan import with_running_max

    daily = nav_series(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "nav_points"))
    start = F.date_sub(F.lit(as_of).cast("date"), F.col("horizon"))
    rows = daily.withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in S.HORIZONS]))).where(F.col("rpt_date") >= start)
    peaked = with_running_max(rows, ["code", "horizon"], "rpt_date", "nav", "peak", S.month_bucket("rpt_date"))
    dd = peaked.withColumn("dd", F.when(F.col("peak") > 0, F.col("nav") / F.col("peak") - 1.0))
    return dd.groupBy("code", "horizon").agg(
        F.min(F.struct("dd", "rpt_date")).alias("_w"), F.max(F.struct("rpt_date", "dd")).alias("_l")
    ).select("code", F.col("horizon").cast("int").alias("horizon"), F.col("_w.dd").alias("max_drawdown"),
             F.col("_w.rpt_date").alias("trough_date"), F.col("_l.dd").alias("last_drawdown"))


def portfolio_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of all held wealth products, with a growth index that entries and exits don't distort;
    the report is stored."""
    products, path = read_table(spark, data_dir, "products"), fresh_path(spark, "portfolio")
    shares = products.groupBy("code").agg(F.max("share").alias("share"))
    daily = nav_series(products, read_table(spark, data_dir, "nav_points"), min_share=1)
    report = S.portfolio_index(daily.join(shares, "code"))
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def run_nav_report(
    spark: SparkSession, products_path: str, points_path: str, as_of: dt.date, out_dir: str
) -> DataFrame:
    """The NAV job: read inputs with declared schemas, write the daily NAV store
    (partitioned by code) and the rebased report, and return the report as stored."""
    products = spark.read.schema(schemas.PRODUCTS).parquet(products_path)
    points = spark.read.schema(schemas.NAV_POINTS).parquet(points_path)
    daily = nav_series(products, points)
    daily_path = f"{out_dir}/nav_daily"
    (
        daily.repartitionByRange("code", "rpt_date")
        .sortWithinPartitions("code", "rpt_date")
        .write.mode("overwrite")
        .partitionBy("code")
        .parquet(daily_path)
    )
    stored = spark.read.schema(daily.schema).parquet(daily_path)
    report = S.rebase_trailing(stored.drop("filled"), as_of, value="nav", before_as_of=False).select(
        "code", "horizon", "rpt_date", "nav", "rebased"
    )
    report_path = f"{out_dir}/nav_report"
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def nav_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole NAV job as of 2025-01-01 over the watch list and the scraped points."""
    return run_nav_report(
        spark,
        f"{data_dir}/products.parquet",
        f"{data_dir}/nav_points.parquet",
        AS_OF,
        fresh_path(spark, "nav-report"),
    )


def sync_nav_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points appended to a store holding everything up to 2024-06-30: per code only
    dates after its last stored date, one row per (code, date), latest fetch wins."""
    store = fresh_path(spark, "point-store")
    points = read_table(spark, data_dir, "nav_points")
    append_series(points.where(F.col("rpt_date") <= F.lit(STORE_CUTOFF)), store, "code", "rpt_date")
    return sync_point_store(spark, f"{data_dir}/nav_points.parquet", store).select("code", "rpt_date", "value", "fetched_at")


def sync_point_store(spark: SparkSession, landed_path: str, store_path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Append newly scraped points to the per-product store (partitioned by code, each
    code's points in date order): only dates after the code's last stored date, latest
    fetch per date. Returns the appended points; a rerun appends nothing."""
    landed = spark.read.schema(schemas.NAV_POINTS).parquet(landed_path)
    stored = read_store(spark, store_path, schemas.NAV_POINTS)
    fresh = S.clean_points(S.incremental_sync(stored, landed, S.default_mark(as_of), date="rpt_date"))
    staged = fresh_path(spark, "staged-points")
    fresh.select(*schemas.NAV_POINTS.fieldNames()).write.mode("overwrite").parquet(staged)
    appended = spark.read.schema(schemas.NAV_POINTS).parquet(staged)
    append_series(appended, store_path, "code", "rpt_date")
    return appended


def latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last reported date and value per listed product (1.0 when it has no points)."""
    products = read_table(spark, data_dir, "products")
    clean = S.clean_points(read_table(spark, data_dir, "nav_points"))
    return S.latest_per_key(products, clean)


def compound_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV of income-reporting products, compounded from 1.0 over their clean points."""
    types = S.product_types(read_table(spark, data_dir, "products"))
    revenue = types.where(F.col("value_type") == "revenue").select("code")
    clean = S.clean_points(read_table(spark, data_dir, "nav_points")).join(revenue, "code")
    return S.compound_income(clean.select("code", "rpt_date", F.col("value").alias("income"))).select(
        "code", "rpt_date", "income", "nav"
    )


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points of every code with each missing calendar day interpolated."""
    clean = S.clean_points(read_table(spark, data_dir, "nav_points"))
    return S.fill_daily_gaps(clean.select("code", "rpt_date", "value"))


def rebase_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled raw series rebased at the four trailing horizons before 2025-01-01."""
    filled = fill_daily_gaps(spark, data_dir)
    return S.rebase_trailing(filled, AS_OF).select("code", "horizon", "rpt_date", "rebased")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rebased series at its last date against simple-interest lines of 0% to 5%."""
    return S.benchmark_returns(rebase_trailing(spark, data_dir), AS_OF)


def watchlist_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points of watched codes (any listing with share of 30 or more), with their type."""
    types = S.product_types(read_table(spark, data_dir, "products")).where("watched")
    clean = S.clean_points(read_table(spark, data_dir, "nav_points"))
    return clean.join(types.select("code", "value_type"), "code").select("code", "value_type", "rpt_date", "value")


_CLEAN_SQL = """clean AS (
  SELECT code, rpt_date, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY code, rpt_date ORDER BY fetched_at DESC, value DESC) AS rn
    FROM nav_points WHERE value IS NOT NULL) WHERE rn = 1)"""

_TYPES_SQL = """types AS (
  SELECT code, bool_or(share >= 30) AS watched,
         CASE WHEN bool_or(value_type = 'net_value') THEN 'net_value' ELSE 'revenue' END AS value_type
  FROM products GROUP BY code)"""


def _fill_sql(src: str, val: str) -> str:
    return f"""nx AS (
  SELECT code, rpt_date, {val} AS v, lead(rpt_date) OVER w AS nd, lead({val}) OVER w AS nv
  FROM {src} WINDOW w AS (PARTITION BY code ORDER BY rpt_date)),
filled AS (
  SELECT code, rpt_date, v, false AS filled FROM nx
  UNION ALL
  SELECT code, CAST(rpt_date + CAST(k AS INTEGER) AS DATE), v + (nv - v) * k / date_diff('day', rpt_date, nd), true
  FROM (SELECT *, unnest(range(1, date_diff('day', rpt_date, nd))) AS k FROM nx
        WHERE date_diff('day', rpt_date, nd) > 1))"""


LATEST_NAV_SQL = f"""WITH {_CLEAN_SQL},
last AS (SELECT code, max(rpt_date) AS last_date, arg_max(value, rpt_date) AS last_value FROM clean GROUP BY code)
SELECT p.code, l.last_date, coalesce(l.last_value, 1.0) AS last_value
FROM (SELECT DISTINCT code FROM products) p LEFT JOIN last l ON p.code = l.code"""

COMPOUND_NAV_SQL = f"""WITH {_CLEAN_SQL}, {_TYPES_SQL}
SELECT c.code, c.rpt_date, c.value AS income,
  exp(sum(ln(1 + c.value / 10000)) OVER (PARTITION BY c.code ORDER BY c.rpt_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS nav
FROM clean c JOIN types t ON c.code = t.code WHERE t.value_type = 'revenue'"""

FILL_DAILY_GAPS_SQL = f"""WITH {_CLEAN_SQL}, {_fill_sql('clean', 'value')}
SELECT code, rpt_date, v AS value, filled FROM filled"""

REBASE_TRAILING_SQL = f"""WITH {_CLEAN_SQL}, {_fill_sql('clean', 'value')},
hz AS (SELECT unnest([366, 181, 61, 31]) AS horizon),
kept AS (SELECT f.code, f.rpt_date, f.v, h.horizon FROM filled f, hz h
         WHERE f.rpt_date >= DATE '2025-01-01' - h.horizon AND f.rpt_date < DATE '2025-01-01'),
based AS (SELECT *, first_value(v) OVER (PARTITION BY code, horizon ORDER BY rpt_date) AS base FROM kept)
SELECT code, CAST(horizon AS INTEGER) AS horizon, rpt_date, CASE WHEN base <> 0 THEN v / base END AS rebased
FROM based"""

BENCHMARK_RETURNS_SQL = f"""WITH r AS ({REBASE_TRAILING_SQL}),
last AS (SELECT code, horizon, max(rpt_date) AS last_date, arg_max(rebased, rpt_date) AS rebased
         FROM r GROUP BY code, horizon),
rates AS (SELECT unnest([0.00, 0.01, 0.02, 0.03, 0.04, 0.05])::DOUBLE AS rate)
SELECT code, horizon, rate, last_date, rebased,
  1 + rate * date_diff('day', DATE '2025-01-01' - horizon, last_date) / 360.0 AS benchmark,
  rebased - (1 + rate * date_diff('day', DATE '2025-01-01' - horizon, last_date) / 360.0) AS excess
FROM last, rates"""

WATCHLIST_SERIES_SQL = f"""WITH {_CLEAN_SQL}, {_TYPES_SQL}
SELECT c.code, t.value_type, c.rpt_date, c.value FROM clean c JOIN types t ON c.code = t.code WHERE t.watched"""

SYNC_NAV_POINTS_SQL = """WITH stored AS (SELECT * FROM nav_points WHERE rpt_date <= DATE '2024-06-30'),
incoming AS (SELECT * FROM nav_points WHERE NOT (rpt_date <= DATE '2024-06-30') OR rpt_date IS NULL),
marks AS (SELECT code, max(rpt_date) AS mark FROM stored GROUP BY code),
fresh AS (SELECT i.* FROM incoming i LEFT JOIN marks m ON i.code = m.code
          WHERE i.value IS NOT NULL AND i.rpt_date > coalesce(m.mark, DATE '2023-12-31'))
SELECT code, rpt_date, value, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY code, rpt_date ORDER BY fetched_at DESC, value DESC) AS rn FROM fresh)
WHERE rn = 1"""

NAV_REPORT_SQL = f"""WITH {_CLEAN_SQL}, {_TYPES_SQL},
nav AS (
  SELECT c.code, c.rpt_date,
    CASE WHEN t.value_type = 'net_value' THEN c.value
         ELSE exp(sum(ln(1 + c.value / 10000)) OVER (PARTITION BY c.code ORDER BY c.rpt_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS nav
  FROM clean c JOIN types t ON c.code = t.code WHERE t.watched),
{_fill_sql('nav', 'nav')},
hz AS (SELECT unnest([366, 181, 61, 31]) AS horizon),
kept AS (SELECT f.code, f.rpt_date, f.v, h.horizon FROM filled f, hz h
         WHERE f.rpt_date >= DATE '2025-01-01' - h.horizon),
based AS (SELECT *, first_value(v) OVER (PARTITION BY code, horizon ORDER BY rpt_date) AS base FROM kept)
SELECT code, CAST(horizon AS INTEGER) AS horizon, rpt_date, v AS nav,
  CASE WHEN base <> 0 THEN v / base END AS rebased FROM based"""

NAV_DRAWDOWN_SQL = f"""WITH {_CLEAN_SQL}, {_TYPES_SQL},
nav AS (
  SELECT c.code, c.rpt_date,
    CASE WHEN t.value_type = 'net_value' THEN c.value
         ELSE exp(sum(ln(1 + c.value / 10000)) OVER (PARTITION BY c.code ORDER BY c.rpt_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS nav
  FROM clean c JOIN types t ON c.code = t.code WHERE t.watched),
{_fill_sql('nav', 'nav')},
hz AS (SELECT unnest([366, 181, 61, 31]) AS horizon),
kept AS (SELECT f.code, f.rpt_date, f.v, h.horizon FROM filled f, hz h WHERE f.rpt_date >= DATE '2025-01-01' - h.horizon),
pk AS (SELECT *, max(v) OVER (PARTITION BY code, horizon ORDER BY rpt_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM kept),
dd AS (SELECT *, CASE WHEN peak > 0 THEN v / peak - 1 END AS d FROM pk)
SELECT code, CAST(horizon AS INTEGER) AS horizon, min(d) AS max_drawdown, arg_min(rpt_date, (d, rpt_date)) AS trough_date,
       arg_max(d, rpt_date) AS last_drawdown
FROM dd GROUP BY code, horizon"""

PORTFOLIO_INDEX_SQL = f"""WITH {_CLEAN_SQL}, {_TYPES_SQL},
held AS (SELECT code, max(share) AS share FROM products GROUP BY code HAVING max(share) > 0),
nav AS (
  SELECT c.code, c.rpt_date,
    CASE WHEN t.value_type = 'net_value' THEN c.value
         ELSE exp(sum(ln(1 + c.value / 10000)) OVER (PARTITION BY c.code ORDER BY c.rpt_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS nav
  FROM clean c JOIN types t ON c.code = t.code JOIN held ON held.code = c.code),
{_fill_sql('nav', 'nav')},
w AS (SELECT f.code, f.rpt_date, share * v AS w FROM filled f JOIN held USING (code)),
d AS (SELECT a.rpt_date, count(*) AS n_products, sum(a.w) AS value, sum(a.w) FILTER (b.w IS NOT NULL) / nullif(sum(b.w), 0) AS growth
  FROM w a LEFT JOIN w b ON a.code = b.code AND a.rpt_date = b.rpt_date + 1 GROUP BY a.rpt_date)
SELECT *, coalesce(product(growth) OVER (ORDER BY rpt_date), 1) AS growth_index FROM d"""
