"""Keyed daily series: cleaning, compounding, gap filling, rebasing and syncing.

A series is a table ``(key, date, value, ...)``. Cleaning, marks and latest values
are aggregates with map-side combine; ordered work goes through the bucketed
scans of ``kestrel.operators.scan`` so that one very long series still spreads
over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import with_next, with_running_product

# Trailing horizons of the NAV report, in days before the as-of date.
HORIZONS = (366, 181, 61, 31)
# Yearly rates of the simple-interest benchmark lines.
BENCHMARK_RATES = (0.00, 0.01, 0.02, 0.03, 0.04, 0.05)


def month_bucket(date_col: str) -> Column:
    """Coarse scan bucket for a date: the first day of its month."""
    return F.trunc(F.col(date_col), "month")


def clean_points(
    points: DataFrame,
    key: str = "code",
    date: str = "rpt_date",
    value: str = "value",
    fetched: str = "fetched_at",
) -> DataFrame:
    """Drop null values; per (key, date) keep the latest fetch, ties to the larger value."""
    best = F.max(F.struct(F.col(fetched), F.col(value))).alias("_best")
    return (
        points.where(F.col(value).isNotNull())
        .groupBy(key, date)
        .agg(best)
        .select(key, date, F.col(f"_best.{value}").alias(value), F.col(f"_best.{fetched}").alias(fetched))
    )


def product_types(products: DataFrame, min_share: int = 30) -> DataFrame:
    """One row per listed code: ``watched`` (any listing holds ``min_share`` or more) and
    ``value_type`` (``net_value`` if any listing says so, else ``revenue``)."""
    return products.groupBy("code").agg(
        F.max(F.col("share") >= min_share).alias("watched"),
        F.when(F.max(F.col("value_type") == "net_value"), F.lit("net_value"))
        .otherwise(F.lit("revenue"))
        .alias("value_type"),
    )


def compound_income(
    series: DataFrame, key: str = "code", date: str = "rpt_date", income: str = "income", out: str = "nav"
) -> DataFrame:
    """NAV from income per 10,000 units: nav(t) = nav(t-1) * (1 + income(t) / 10000), from 1.0."""
    return with_running_product(
        series, [key], date, F.lit(1.0) + F.col(income) / F.lit(10000.0), out, month_bucket(date)
    )


def fill_daily_gaps(
    series: DataFrame, key: str = "code", date: str = "rpt_date", value: str = "value"
) -> DataFrame:
    """Add every missing calendar day between a key's observations by linear interpolation.

    Returns ``(key, date, value, filled)``; nothing is added before the first or after
    the last observation. ``series`` must have one row per (key, date).
    """
    nxt = with_next(series.select(key, date, value), [key], date, [value], month_bucket(date))
    span = F.coalesce(F.datediff(F.col(f"next_{date}"), F.col(date)), F.lit(1))
    # offset 0 is the observed day itself; offsets 1..span-1 are the missing days after it
    rows = nxt.select(key, date, value, F.col(f"next_{value}").alias("_vb"), span.alias("_span"),
                      F.explode(F.sequence(F.lit(0), span - 1)).alias("_k"))
    interp = F.col(value) + (F.col("_vb") - F.col(value)) * F.col("_k") / F.col("_span")
    return rows.select(
        key,
        F.date_add(F.col(date), F.col("_k")).alias(date),
        F.when(F.col("_k") == 0, F.col(value)).otherwise(interp).alias(value),
        (F.col("_k") > 0).alias("filled"),
    )


def rebase_trailing(
    series: DataFrame,
    as_of: dt.date,
    horizons: Sequence[int] = HORIZONS,
    key: str = "code",
    date: str = "rpt_date",
    value: str = "value",
    out: str = "rebased",
    before_as_of: bool = True,
) -> DataFrame:
    """For each horizon h, divide each key's values from ``as_of - h`` on by the first of them.

    Returns the input columns plus ``horizon`` and ``out``. A zero base gives null.
    With ``before_as_of`` rows on or after ``as_of`` are left out.
    """
    as_of_lit = F.lit(as_of).cast("date")
    exploded = series.withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    cond = F.col(date) >= F.date_sub(as_of_lit, F.col("horizon"))
    if before_as_of:
        cond = cond & (F.col(date) < as_of_lit)
    kept = exploded.where(cond)
    bases = kept.groupBy(key, "horizon").agg(F.min_by(F.col(value), F.col(date)).alias("_base"))
    return (
        kept.join(bases, [key, "horizon"])
        .withColumn(out, F.when(F.col("_base") != 0, F.col(value) / F.col("_base")))
        .drop("_base")
    )


def benchmark_returns(
    rebased: DataFrame,
    as_of: dt.date,
    rates: Sequence[float] = BENCHMARK_RATES,
    key: str = "code",
    date: str = "rpt_date",
) -> DataFrame:
    """Compare each (key, horizon) series at its last date with lines ``1 + rate * days / 360``."""
    last = rebased.groupBy(key, "horizon").agg(F.max(F.struct(F.col(date), F.col("rebased"))).alias("_l"))
    start = F.date_sub(F.lit(as_of).cast("date"), F.col("horizon"))
    days = F.datediff(F.col("last_date"), start)
    return (
        last.select(key, "horizon", F.col(f"_l.{date}").alias("last_date"), F.col("_l.rebased").alias("rebased"))
        .withColumn("rate", F.explode(F.array(*[F.lit(float(r)) for r in rates])))
        .withColumn("benchmark", F.lit(1.0) + F.col("rate") * days / F.lit(360.0))
        .withColumn("excess", F.col("rebased") - F.col("benchmark"))
        .select(key, "horizon", "rate", "last_date", "rebased", "benchmark", "excess")
    )


def latest_per_key(
    keys: DataFrame, series: DataFrame, key: str = "code", date: str = "rpt_date", value: str = "value",
    default: float = 1.0,
) -> DataFrame:
    """Last date and value per key of ``keys``; a key without points gets ``default``."""
    last = series.groupBy(key).agg(F.max(F.struct(F.col(date), F.col(value))).alias("_l"))
    return (
        keys.select(key)
        .distinct()
        .join(last, key, "left")
        .select(
            key,
            F.col(f"_l.{date}").alias("last_date"),
            F.coalesce(F.col(f"_l.{value}"), F.lit(float(default))).alias("last_value"),
        )
    )


def default_mark(as_of: dt.date, lookback_days: int = 730, month: int = 12, day: int = 31) -> Column:
    """Mark of a key with nothing stored: a fixed day of the year ``lookback_days`` before ``as_of``."""
    year = F.year(F.date_sub(F.lit(as_of).cast("date"), lookback_days))
    return F.make_date(year, F.lit(month), F.lit(day))


def incremental_sync(
    stored: DataFrame,
    incoming: DataFrame,
    mark_default: Column,
    key: str = "code",
    date: str = "rpt_date",
) -> DataFrame:
    """Incoming rows strictly later than their key's last stored date.

    A key absent from the store starts after ``mark_default``. Null dates never qualify.
    """
    marks = stored.groupBy(key).agg(F.max(date).alias("_mark"))
    return (
        incoming.join(marks, key, "left")
        .where(F.col(date) > F.coalesce(F.col("_mark"), mark_default))
        .drop("_mark")
    )


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored, one per key.

    Among differing incoming rows of one key the largest (comparing the other columns in
    order) is kept, so reruns pick the same row. Never updates stored rows; applying the
    result and rerunning adds nothing.
    """
    keys = list(keys)
    rest = [c for c in incoming.columns if c not in keys]
    fresh = incoming.join(stored.select(*keys).distinct(), keys, "left_anti")
    best = fresh.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*incoming.columns)


def series_slice(
    series: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date,
    key: str = "code", date: str = "tran_date", value: str = "close",
) -> DataFrame:
    """Date and value for chosen keys in an inclusive date range, in (key, date) order."""
    return (
        series.where(F.col(key).isin(list(keys)) & F.col(date).between(F.lit(start), F.lit(end)))
        .select(key, date, value)
        .orderBy(key, date)
    )


def portfolio_index(holdings: DataFrame, key: str = "code", date: str = "rpt_date", value: str = "nav", share: str = "share") -> DataFrame:
    """``(date, n_products, value, growth, growth_index)`` of a portfolio whose members come and go.

    ``holdings`` has one row for each member and calendar day, without gaps in a member's own days. ``growth``
    compares a day with the one before over the members held on both, so an entry or exit changes the value
    but not the index; it is null where there are none or they were worth nothing.
    """
    worth = holdings.select(key, date, (F.col(share) * F.col(value)).alias("worth"))
    following = with_next(worth, [key], date, ["worth"], month_bucket(date)).where(F.col(f"next_{date}").isNotNull())
    grown = following.groupBy(F.col(f"next_{date}").alias(date)).agg(F.sum("next_worth").alias("_now"), F.sum("worth").alias("_before"))
    daily = worth.groupBy(date).agg(F.count("*").alias("n_products"), F.sum("worth").alias("value")).join(grown, date, "left")
    growth = F.when(F.col("_before") != 0, F.col("_now") / F.col("_before"))
    upto = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)  # a row for each calendar day
    return (daily.withColumn("growth", growth).withColumn("growth_index", F.coalesce(F.product("growth").over(upto), F.lit(1.0)))
            .select(date, "n_products", "value", "growth", "growth_index"))
