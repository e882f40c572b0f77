"""Market data jobs: incremental bar sync, idempotent holder loads, top holders and slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import reports
from kestrel.operators import series as S
from kestrel.operators.episodes import missing_ranges
from kestrel.sources import schemas
from kestrel.sources.tables import fresh_path, read_store, read_table

AS_OF = dt.date(2025, 1, 1)
STORE_CUTOFF = dt.date(2024, 6, 30)
BAR_KEY = ["tran_date", "code"]
HOLDER_KEY = ["stat_date", "code", "seqno"]


def _seeded_store(spark: SparkSession, table: DataFrame, date: str) -> str:
    """A new store that holds the table's rows up to the cutoff."""
    path = fresh_path(spark, "store")
    table.where(F.col(date) <= F.lit(STORE_CUTOFF)).write.parquet(path)
    return path


def new_bars(stored: DataFrame, incoming: DataFrame, as_of: dt.date) -> DataFrame:
    """Bars to append: per code only dates after its last stored date (a new code starts
    after 1 January of the year ``as_of - 730 days``), each (date, code) once and never
    a stored key."""
    fresh = S.incremental_sync(stored, incoming, S.default_mark(as_of, month=1, day=1), date="tran_date")
    return S.insert_if_absent(stored, fresh, BAR_KEY)


def append_new(spark: SparkSession, fresh: DataFrame, store_path: str, schema, key: str, order: str) -> DataFrame:
    """Stage ``fresh`` in a new folder, append it to the store (sorted by ``key`` and
    ``order``) and return the staged rows. Staging first keeps the store out of the plan
    that computes the new rows."""
    staged = fresh_path(spark, "staged")
    fresh.write.mode("overwrite").parquet(staged)
    appended = spark.read.schema(schema).parquet(staged)
    appended.repartitionByRange(key, order).sortWithinPartitions(key, order).write.mode("append").parquet(store_path)
    return appended


def sync_bar_store(spark: SparkSession, landed_path: str, store_path: str, as_of: dt.date) -> DataFrame:
    """Read landed bar files with the declared schema, append new bars to the store and
    return the appended rows. Rerunning appends nothing, so a stopped run resumes from the
    marks already stored."""
    landed = spark.read.schema(schemas.BARS).parquet(landed_path)
    stored = read_store(spark, store_path, schemas.BARS)
    return append_new(spark, new_bars(stored, landed, as_of), store_path, schemas.BARS, "code", "tran_date")


def load_holder_store(spark: SparkSession, extracts_path: str, store_path: str) -> DataFrame:
    """Read vendor holder extracts with the declared schema and append every (report date,
    code, rank) not yet stored; safe to rerun after a stop."""
    incoming = spark.read.schema(schemas.HOLDERS).parquet(extracts_path)
    stored = read_store(spark, store_path, schemas.HOLDERS)
    fresh = S.insert_if_absent(stored, incoming, HOLDER_KEY)
    return append_new(spark, fresh, store_path, schemas.HOLDERS, "code", "stat_date")


def sync_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars appended from the landed files to a store holding everything up to 2024-06-30."""
    store = _seeded_store(spark, read_table(spark, data_dir, "bars"), "tran_date")
    return sync_bar_store(spark, f"{data_dir}/bars.parquet", store, AS_OF).select(*[f.name for f in schemas.BARS.fields])


def load_top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder rows appended to a store holding everything up to 2024-06-30, one per
    (report date, code, rank); stored keys are never touched."""
    store = _seeded_store(spark, read_table(spark, data_dir, "holders"), "stat_date")
    return load_holder_store(spark, f"{data_dir}/holders.parquet", store).select(*[f.name for f in schemas.HOLDERS.fields])


def top_holders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` holders per security and report date by shares (null shares last), then
    holder and vendor rank; exact repeated rows count once. Rows equal on all three are
    ordered by their remaining columns so the numbering is reproducible."""
    holders = read_table(spark, data_dir, "holders").distinct()
    w = Window.partitionBy("code", "stat_date").orderBy(
        F.desc_nulls_last("shares"), F.asc_nulls_last("holder"), F.asc_nulls_last("seqno"),
        F.asc_nulls_last("percent"), F.asc_nulls_last("up_and_down"), F.asc_nulls_last("ud_percent"),
    )
    return (
        holders.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("code", "stat_date", F.col("rank").cast("int").alias("rank"), "holder", "shares", "percent")
    )


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days that a security lacks between its first and last bar, as date ranges to load again: the
    incremental sync only looks past the last stored date."""
    return missing_ranges(read_table(spark, data_dir, "bars"), "code", "tran_date")


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and close of the three smallest codes for the first quarter of 2024, in date order."""
    bars = read_table(spark, data_dir, "bars")
    first3 = bars.select("code").distinct().orderBy("code").limit(3)
    kept = bars.join(F.broadcast(first3), "code", "left_semi")
    return kept.where(F.col("tran_date").between(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 3, 31)))).select(
        "code", "tran_date", "close"
    ).orderBy("code", "tran_date")


def conform_statements(extracts: dict[str, DataFrame], load_date: dt.date) -> DataFrame:
    """Conform the five vendor statement layouts and stack their measures in long form."""
    out = None
    for layout in reports.STATEMENT_LAYOUTS:
        if layout.name not in extracts:
            continue
        long = reports.measures_long(reports.conform(extracts[layout.name], layout, load_date), layout)
        out = long if out is None else out.unionByName(long)
    return out


SYNC_DAILY_BARS_SQL = """WITH stored AS (SELECT * FROM bars WHERE tran_date <= DATE '2024-06-30'),
incoming AS (SELECT * FROM bars WHERE NOT (tran_date <= DATE '2024-06-30') OR tran_date IS NULL),
marks AS (SELECT code, max(tran_date) AS mark FROM stored GROUP BY code),
fresh AS (SELECT i.* FROM incoming i LEFT JOIN marks m ON i.code = m.code
          WHERE i.tran_date > coalesce(m.mark, DATE '2023-01-01')
            AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.tran_date = i.tran_date AND s.code = i.code))
SELECT tran_date, code, open, close, high, low, volume, amplitude, change_rate, turnover_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY tran_date, code ORDER BY open DESC NULLS LAST, close DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, amplitude DESC NULLS LAST,
    change_rate DESC NULLS LAST, turnover_rate DESC NULLS LAST) AS rn FROM fresh) WHERE rn = 1"""

LOAD_TOP_HOLDERS_SQL = """WITH stored AS (SELECT * FROM holders WHERE stat_date <= DATE '2024-06-30'),
incoming AS (SELECT * FROM holders WHERE NOT (stat_date <= DATE '2024-06-30') OR stat_date IS NULL),
fresh AS (SELECT i.* FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.stat_date = i.stat_date AND s.code = i.code AND s.seqno = i.seqno))
SELECT stat_date, code, seqno, holder, shares, percent, up_and_down, ud_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY stat_date, code, seqno ORDER BY holder DESC NULLS LAST,
    shares DESC NULLS LAST, percent DESC NULLS LAST, up_and_down DESC NULLS LAST, ud_percent DESC NULLS LAST) AS rn
  FROM fresh) WHERE rn = 1"""

TOP_HOLDERS_SQL = """WITH d AS (SELECT DISTINCT * FROM holders),
r AS (SELECT *, row_number() OVER (PARTITION BY code, stat_date ORDER BY shares DESC NULLS LAST, holder NULLS LAST,
        seqno NULLS LAST, percent NULLS LAST, up_and_down NULLS LAST, ud_percent NULLS LAST) AS rank FROM d)
SELECT code, stat_date, CAST(rank AS INTEGER) AS rank, holder, shares, percent FROM r WHERE rank <= 10"""

SERIES_SLICE_SQL = """SELECT code, tran_date, close FROM bars
WHERE code IN (SELECT DISTINCT code FROM bars ORDER BY code LIMIT 3)
  AND tran_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""

MISSING_BARS_SQL = """WITH d AS (SELECT tran_date, row_number() OVER (ORDER BY tran_date) AS i FROM (SELECT DISTINCT tran_date FROM bars)),
s AS (SELECT code, min(tran_date) AS a, max(tran_date) AS b FROM bars GROUP BY code),
m AS (SELECT code, d.tran_date, i - row_number() OVER (PARTITION BY code ORDER BY i) AS run FROM s JOIN d ON d.tran_date BETWEEN a AND b
  WHERE NOT EXISTS (SELECT 1 FROM bars x WHERE x.code = s.code AND x.tran_date = d.tran_date))
SELECT code, min(tran_date) AS from_date, max(tran_date) AS to_date, count(*) AS n_days FROM m GROUP BY code, run"""
