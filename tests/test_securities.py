import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import securities as S
from kestrel.plans import securities as P
from tests.oracle import assert_matches

START = dt.date(2024, 1, 1)


@pytest.fixture(params=["sf0.001", "sf0.1", "odd"])
def market_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", [(P.correlated_securities, P.CORRELATED_SECURITIES_SQL), (P.holder_portfolios, P.HOLDER_PORTFOLIOS_SQL)])
def test_matches_reference_sql(spark, market_dir, job, sql):
    assert_matches(job(spark, market_dir), market_dir, sql)


def _changes(spark, series):
    rows = [(code, START + dt.timedelta(i), float(v)) for code, values in series.items() for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "code string, tran_date date, change double")


def test_correlations_over_many_blocks_match_numpy(spark):
    """Blocks of three codes, ties, gaps, and codes that don't vary on the shared days or at all."""
    rng = np.random.default_rng(5)
    series = {f"c{i:02d}": list(rng.normal(0.001, 0.02, 30)) for i in range(9)}
    series["twin"] = [2 * v + 1 for v in series["c00"]]
    series["twin2"] = [3 * v for v in series["c00"]]
    series["flat"] = [0.01] * 30
    series["late"] = [0.5] + [0.1] * 29  # constant but for its first day
    series["c01"][0] = None
    series["short"] = list(rng.normal(0, 1, 9)) + [None] * 21
    for code in ("c02", "c03"):
        series[code][5:15] = [None] * 10
    want = {}
    for a, x in series.items():
        found = []
        for b, y in series.items():
            both = [(p, q) for p, q in zip(x, y) if p is not None and q is not None]
            p, q = np.array(both).T
            if a != b and len(both) >= 10 and np.ptp(p) > 0 and np.ptp(q) > 0:
                found.append((-round(np.corrcoef(p, q)[0, 1], 9), b, len(both)))
        want.update({(a, r): f for r, f in enumerate(sorted(found)[:4], 1)})
    rows = S.most_correlated(_changes(spark, series), k=4, least=10, block=3).collect()
    assert {(r.code, r["rank"]): (r.other_code, r.n_days) for r in rows} == {k: v[1:] for k, v in want.items()}
    assert all(math.isclose(r.correlation, -want[r.code, r["rank"]][0], abs_tol=1e-8) for r in rows)
    seen = {(r.code, r.other_code): r.correlation for r in rows}
    assert all(c == seen.get((b, a), c) for (a, b), c in seen.items())


def test_portfolio_of_one_holder(spark):
    q1, q2, q3 = dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30)
    held = [(q1, "a", 1, " Fund　", 10.0), (q1, "a", 1, "Fund", 10.0), (q1, "a", 2, "Fund", 5.0), (q1, "b", 1, "Fund", 1.0),
            (q2, "b", 1, "Fund\t", 4.0), (q2, "z", 1, "Fund", 7.0), (q3, "a", 1, "fund", 1.0)]
    bars = [(dt.date(2024, 3, 1), "a", 2.0), (dt.date(2024, 3, 1), "a", 3.0), (dt.date(2024, 6, 30), "a", 4.0), (dt.date(2024, 7, 1), "a", 9.0), (q1, "b", 10.0)]
    closes = S.daily_closes(spark.createDataFrame(bars, "tran_date date, code string, close double"))
    rows = S.holder_portfolios(spark.createDataFrame(held, "stat_date date, code string, seqno int, holder string, shares double"), closes)
    assert {tuple(r) for r in rows.collect()} == {
        (q1, "Fund", 2, 0, 55.0, None),
        (q2, "Fund", 2, 1, 40.0, -15 * 4.0 + 3 * 10.0),
        (q3, "Fund", 0, 0, 0.0, -40.0),
        (q3, "fund", 1, 0, 9.0, 9.0),
    }


def test_backtest_follows_from_its_forecasts(spark, market_dir):
    rows = {r.quarter: r for r in P.next_close_backtest(spark, market_dir).collect()}
    stored = P.stored_forecasts(spark, spark.read.parquet(f"{market_dir}/bars.parquet")).toPandas()
    bars = spark.read.parquet(f"{market_dir}/bars.parquet").toPandas().groupby(["code", "tran_date"], as_index=False)["close"].max()
    bars["previous"] = bars.groupby("code")["close"].shift()
    tests = bars[(bars.previous > 0) & (bars.tran_date >= START)]
    assert sorted(zip(stored.code, stored.tran_date, stored.previous)) == sorted(zip(tests.code, tests.tran_date, tests.previous))
    assert stored.prediction.notna().all() and set(rows) == set(stored.quarter)
    for quarter, group in stored.groupby("quarter"):
        r = rows[quarter]
        assert r.n_test == len(group)
        assert math.isclose(r.baseline_rmse, np.sqrt((((group.previous - group.close) / group.previous) ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(r.rmse, np.sqrt((((group.prediction - group.close) / group.previous) ** 2).mean()), rel_tol=1e-9)
        assert len(group) < 1000 or r.rmse <= 1.1 * r.baseline_rmse


def test_forecasts_know_nothing_of_later_bars(spark, data_root):
    bars, day = spark.read.parquet(f"{data_root}/sf0.01/bars.parquet"), dt.date(2024, 5, 15)
    other = bars.withColumn("close", F.when(F.col("tran_date") >= day, F.col("close") * 3 + 1).otherwise(F.col("close")))

    def until(rows):
        return {(r.code, r.tran_date): r.prediction for r in S.forecast_closes(S.daily_closes(rows), 2024).where(F.col("tran_date") <= day).collect()}

    a, b = until(bars), until(other)
    assert a.keys() == b.keys() and len(a) > 100
    assert all(math.isclose(v, b[k], rel_tol=1e-12) for k, v in a.items())


def test_forecasts_learn_a_pattern_and_start_without_one(spark):
    """Closes that rise and fall by turns can be foretold once seen; the first quarter has nothing to learn from."""
    rows = [("a", START + dt.timedelta(i), 100.0 + 5 * (i % 2)) for i in range(360)]
    found = S.forecast_closes(spark.createDataFrame(rows, "code string, tran_date date, close double"), 2024).toPandas()
    first = found[found.quarter == 1]
    assert (first.prediction == first.previous).all()
    last = found[found.quarter == 4]
    assert ((last.prediction - last.close) ** 2).mean() < 0.5 * ((last.previous - last.close) ** 2).mean()


def test_no_rows(spark):
    closes = S.daily_closes(spark.createDataFrame([], "code string, tran_date date, close double"))
    assert S.most_correlated(S.with_previous(closes)).count() == 0
    assert S.forecast_closes(closes, 2024).count() == 0
    assert S.holder_portfolios(spark.createDataFrame([], "stat_date date, code string, seqno int, holder string, shares double"), closes).count() == 0
