import pytest

from kestrel.plans import nav
from tests.oracle import assert_matches

CASES = [
    (nav.latest_nav, nav.LATEST_NAV_SQL),
    (nav.compound_nav, nav.COMPOUND_NAV_SQL),
    (nav.fill_daily_gaps, nav.FILL_DAILY_GAPS_SQL),
    (nav.rebase_trailing, nav.REBASE_TRAILING_SQL),
    (nav.benchmark_returns, nav.BENCHMARK_RETURNS_SQL),
    (nav.watchlist_series, nav.WATCHLIST_SERIES_SQL),
    (nav.sync_nav_points, nav.SYNC_NAV_POINTS_SQL),
    (nav.nav_report, nav.NAV_REPORT_SQL),
    (nav.portfolio_index, nav.PORTFOLIO_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_drawdown_matches_reference_sql(spark, data_dir):
    assert_matches(nav.nav_drawdown(spark, data_dir), data_dir, nav.NAV_DRAWDOWN_SQL)


def test_running_max_across_buckets(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kestrel.operators.scan import with_running_max

    # made-up series spanning three months with the peak in the first
    rows = [("A", dt.date(2024, 1, 5), 3.0), ("A", dt.date(2024, 2, 1), 1.0), ("A", dt.date(2024, 3, 9), 2.0), ("B", dt.date(2024, 2, 2), 5.0)]
    df = spark.createDataFrame(rows, "code string, d date, v double")
    out = {(r.code, r.d): r.m for r in with_running_max(df, ["code"], "d", "v", "m", F.trunc("d", "month")).collect()}
    assert out[("A", dt.date(2024, 3, 9))] == 3.0 and out[("B", dt.date(2024, 2, 2))] == 5.0


def test_entries_and_exits_leave_the_index_alone(spark):
    import datetime as dt

    from kestrel.operators.series import portfolio_index

    # made-up holdings: b enters on the third day of January 30 to February 4 and leaves before the last, c is worthless
    days = [dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in range(6)]
    rows = [("a", d, 1.1**i, 10) for i, d in enumerate(days)] + [("b", d, 500 * 1.1**i, 10) for i, d in enumerate(days[2:5])] + [("c", dt.date(2023, 12, 1), 0.0, 1), ("c", dt.date(2023, 12, 2), 5.0, 1)]
    found = portfolio_index(spark.createDataFrame(rows, "code string, rpt_date date, nav double, share int")).orderBy("rpt_date").collect()
    assert [(r.n_products, r.growth, r.growth_index) for r in found[:3]] == [(1, None, 1.0), (1, None, 1.0), (1, None, 1.0)]
    assert [r.n_products for r in found[3:]] == [1, 2, 2, 2, 1]
    assert all(abs(r.growth - 1.1) < 1e-12 and abs(r.growth_index - 1.1 ** (i + 1)) < 1e-12 for i, r in enumerate(found[3:]))
