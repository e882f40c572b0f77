"""Work on daily closes across securities: returns that move together, holdings at market prices and forecasts.

A security has one close a day once its bars are cleaned, so its whole series is short, however often the
bars were loaded: windows over one security are bounded by the number of trading days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNALS = ("constant", "last_return", "week", "month")
LARGEST_MOVE = 0.2


def daily_closes(bars: DataFrame) -> DataFrame:
    """``(code, tran_date, close)``: one close a day, the highest of several."""
    return bars.where("code IS NOT NULL AND tran_date IS NOT NULL").groupBy("code", "tran_date").agg(F.max("close").alias("close"))


def with_previous(closes: DataFrame) -> DataFrame:
    """Add ``previous``, the close of the latest earlier date where it is above 0, and ``change``, the return since."""
    before = F.lag("close").over(Window.partitionBy("code").orderBy("tran_date"))
    return closes.withColumn("previous", before).withColumn("previous", F.when(F.col("previous") > 0, F.col("previous"))).withColumn(
        "change", F.col("close") / F.col("previous") - 1)


def _side(tile: pa.Table, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names in text order, their values with a column for each (0 where missing), and where there are any."""
    order = np.argsort(np.asarray(tile["name"].to_pylist(), dtype=object), kind="stable")
    values, there = np.zeros((len(known), len(order))), np.zeros((len(known), len(order)))
    for column, row in enumerate(order):
        at = np.searchsorted(known, np.asarray(tile["days"][int(row)].values))
        values[at, column], there[at, column] = np.asarray(tile["moves"][int(row)].values), 1
    return np.asarray(tile["name"].to_pylist(), dtype=object)[order], values, there


def _correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of every column of ``a`` with every one of ``b`` on just these days;
    NaN below ``least`` days and where a side doesn't vary."""
    def scaled(values: np.ndarray, there: np.ndarray) -> np.ndarray:
        n = np.maximum(there.sum(0), 1)
        centred = (values - values.sum(0) / n) * there
        spread = np.sqrt((centred**2).sum(0) / n)
        return centred / np.where(spread > 0, spread, 1)

    x, y = scaled(a, in_a), scaled(b, in_b)
    n = in_a.T @ in_b
    days = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x.T @ in_b, in_a.T @ y, (x**2).T @ in_b, in_a.T @ y**2
    vary_x, vary_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
    enough = n >= least
    unsure = enough & ((vary_x <= 1e-6 * square_x) | (vary_y <= 1e-6 * square_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(enough & ~unsure, (x.T @ y - sum_x * sum_y / days) / np.sqrt(vary_x * vary_y), np.nan)
    for i, j in zip(*np.nonzero(unsure)):  # hardly any variation is left on the shared days: look at the values
        shared = (in_a[:, i] > 0) & (in_b[:, j] > 0)
        p, q = a[shared, i], b[shared, j]
        if np.ptp(p) > 0 and np.ptp(q) > 0:
            p, q = p - p.mean(), q - q.mean()
            found[i, j] = (p @ q) / np.sqrt((p @ p) * (q @ q))
    return n.astype(np.int64), np.clip(found, -1, 1)


def most_correlated(changes: DataFrame, k: int = 10, least: int = 60, block: int = 512) -> DataFrame:
    """``(code, rank, other_code, n_days, correlation)``: the ``k`` others whose ``change`` is most correlated.

    ``changes`` has one row per code and date; only days on which both have a value count, and there must be
    ``least`` of them. Correlations equal to 9 decimals go to the first code in text order.

    Codes are dealt into blocks by hash. Every two blocks meet in one task, which multiplies them like matrices
    and returns ``k`` rows for each code, so no row for each pair is ever written.
    """
    series = changes.where(F.col("change").isNotNull() & ~F.isnan("change")).groupBy(F.col("code").alias("name")).agg(
        F.collect_list(F.struct(F.unix_date("tran_date").alias("day"), "change")).alias("s"))
    series = series.where(F.size("s") >= least).select("name", F.col("s.day").alias("days"), F.col("s.change").alias("moves"))
    blocks = -(-series.agg(F.approx_count_distinct("name")).first()[0] // block) or 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))

    def best(names: np.ndarray, others: np.ndarray, n: np.ndarray, found: np.ndarray) -> pa.Table:
        near = np.round(found, 9) + 0.0  # no negative zero, which would sort apart
        first = np.argsort(np.where(np.isnan(near), np.inf, -near), axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(names)), first.shape[1])
        kept = ~np.isnan(near[row, first.ravel()])
        i, j = row[kept], first.ravel()[kept]
        return pa.table({"code": pa.array(names[i], pa.string()), "other_code": pa.array(others[j], pa.string()),
                         "n_days": n[i, j], "correlation": found[i, j], "near": near[i, j]})

    def meet(pair: pa.Table) -> pa.Table:
        low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
        known = np.unique(np.concatenate([np.asarray(d.values) for d in pair["days"]]))
        blocks = np.asarray(pair["block"])
        names, a, in_a = _side(pair.filter(pa.array(blocks == low)), known)
        if low == high:
            n, found = _correlations(a, in_a, a, in_a, least)
            upper = np.triu(np.ones(found.shape, bool), 1)
            found = np.where(upper, found, found.T)  # the same digits from either side
            np.fill_diagonal(found, np.nan)
            return best(names, names, n, found)
        others, b, in_b = _side(pair.filter(pa.array(blocks == high)), known)
        n, found = _correlations(a, in_a, b, in_b, least)
        return pa.concat_tables([best(names, others, n, found), best(others, names, n.T, found.T)])

    pairs = met.drop("with").groupBy("low", "high").applyInArrow(meet, "code string, other_code string, n_days long, correlation double, near double")
    order = Window.partitionBy("code").orderBy(F.desc("near"), "other_code")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("code", "rank", "other_code", "n_days", "correlation")


def latest_closes(closes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(code, stat_date, price)`` for each row of ``wanted``: the close of the latest day up to that date."""
    days = closes.select("code", F.col("tran_date").alias("stat_date"), F.struct("close").alias("quote"), F.lit(False).alias("asked"))
    asked = wanted.select("code", "stat_date").distinct().select("*", F.lit(None).cast(days.schema["quote"].dataType).alias("quote"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("code").orderBy("stat_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return days.unionByName(asked).withColumn("quote", F.last("quote", True).over(so_far)).where("asked").select("code", "stat_date", F.col("quote.close").alias("price"))


def holder_portfolios(holders: DataFrame, closes: DataFrame) -> DataFrame:
    """``(stat_date, holder, n_positions, n_unpriced, value, traded)`` for every holder listed on a report date or
    on the one before: what it owns at market prices, and what it bought less what it sold since.

    Names are compared without the white space around them. Rows that are then equal count once, others of one
    holder and security add up. Securities without a price add nothing; ``traded`` is null on the first date.
    """
    named = holders.withColumn("holder", F.regexp_replace("holder", r"(?U)^\s+|\s+$", "")).distinct()
    held = named.groupBy("stat_date", "holder", "code").agg(F.coalesce(F.sum("shares"), F.lit(0.0)).alias("shares"))
    dates = holders.select("stat_date").distinct()  # a row for each report date
    following = dates.select("stat_date", F.lead("stat_date").over(Window.orderBy("stat_date")).alias("next")).where("next IS NOT NULL")
    now = held.select("stat_date", "holder", "code", "shares", F.lit(0.0).alias("before"), F.lit(True).alias("held"))
    before = held.join(following, "stat_date").select(F.col("next").alias("stat_date"), "holder", "code", F.lit(0.0).alias("shares"), F.col("shares").alias("before"), F.lit(False).alias("held"))
    positions = now.unionByName(before).groupBy("stat_date", "holder", "code").agg(F.sum("shares").alias("shares"), F.sum("before").alias("before"), F.max("held").alias("held"))
    priced = positions.join(latest_closes(closes, positions), ["code", "stat_date"], "left")
    first = dates.agg(F.min("stat_date").alias("first"))

    def total(amount: Column) -> Column:
        return F.round(F.coalesce(F.sum(amount * F.col("price")), F.lit(0.0)), 6)

    sums = priced.groupBy("stat_date", "holder").agg(
        F.count_if("held").alias("n_positions"), F.count_if(F.col("held") & F.col("price").isNull()).alias("n_unpriced"),
        total(F.col("shares")).alias("value"), total(F.col("shares") - F.col("before")).alias("traded"))
    return sums.join(first, F.col("stat_date") == F.col("first"), "left").withColumn("traded", F.when(F.col("first").isNull(), F.col("traded"))).drop("first")


def with_signals(closes: DataFrame) -> DataFrame:
    """``closes`` with ``previous`` and ``change``, and what was known the day before: the last return, the mean
    return of five days and the distance from the mean close of twenty. Moves are cut at 20 %, so that one wrong
    close can't rule a forecast, and missing ones are 0."""
    days = Window.partitionBy("code").orderBy("tran_date")
    known = with_previous(closes)
    signals = {
        "constant": F.lit(1.0),
        "last_return": F.lag("change").over(days),
        "week": F.avg("change").over(days.rowsBetween(-5, -1)),
        "month": F.try_divide(F.col("previous"), F.avg("close").over(days.rowsBetween(-20, -1))) - 1,
    }
    return known.withColumns({name: s if name == "constant" else F.coalesce(_cut(s), F.lit(0.0)) for name, s in signals.items()})


def _cut(move: Column) -> Column:
    return F.when(move.isNotNull() & ~F.isnan(move), F.greatest(F.lit(-LARGEST_MOVE), F.least(F.lit(LARGEST_MOVE), move)))


def forecast_closes(closes: DataFrame, year: int, penalty: float = 1.0) -> DataFrame:
    """``(quarter, code, tran_date, previous, close, prediction)`` for every close of ``year`` that has a previous one.

    Each quarter has its own ridge regression of returns on the signals, learned from all earlier bars. One pass
    sums products of signals for each quarter; a quarter's model needs the sums before it only. Without earlier
    bars the previous close is predicted.
    """
    rows = with_signals(closes).where(F.col("previous").isNotNull() & (F.year("tran_date") <= year))
    rows = rows.withColumn("quarter", F.when(F.year("tran_date") == year, F.quarter("tran_date")).otherwise(0))
    terms = [*SIGNALS, "target"]
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(SIGNALS) for b in terms[i:]]
    learned = rows.withColumn("target", _cut(F.col("change"))).where("target IS NOT NULL").groupBy("quarter").agg(F.array(*products).alias("sums"))
    sums, size = {r["quarter"]: np.array(r["sums"]) for r in learned.collect()}, len(SIGNALS)
    models = []
    for quarter in range(1, 5):
        table = np.zeros((size, size + 1))
        table[np.triu_indices(size, 0, size + 1)] = sum((s for q, s in sums.items() if q < quarter), np.zeros(len(products)))
        square = np.triu(table[:, :size]) + np.triu(table[:, :size], 1).T
        models.append((quarter, np.linalg.solve(square + penalty * np.eye(size), table[:, size]).tolist()))
    weights = closes.sparkSession.createDataFrame(models, "quarter int, weights array<double>")
    move = sum((F.get("weights", F.lit(i)) * F.col(name) for i, name in enumerate(SIGNALS)), F.lit(0.0))
    return rows.join(F.broadcast(weights), "quarter").select(  # four rows
        "quarter", "code", "tran_date", "previous", "close", (F.col("previous") * (1 + move)).alias("prediction"))
