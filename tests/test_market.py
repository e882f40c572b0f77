import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.operators import reports
from kestrel.plans import market
from kestrel.sources import schemas
from tests.oracle import assert_matches

CASES = [
    (market.sync_daily_bars, market.SYNC_DAILY_BARS_SQL),
    (market.load_top_holders, market.LOAD_TOP_HOLDERS_SQL),
    (market.top_holders, market.TOP_HOLDERS_SQL),
    (market.series_slice, market.SERIES_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_bar_sync_is_idempotent_and_resumes(spark, data_dir, scratch):
    bars = spark.read.parquet(f"{data_dir}/bars.parquet")
    landed = f"{scratch}/landed"
    store = f"{scratch}/store"
    bars.where(F.col("tran_date") <= F.lit(dt.date(2024, 3, 31))).write.parquet(f"{landed}/part1")
    first = market.sync_bar_store(spark, f"{landed}/part1", store, market.AS_OF).count()
    assert first > 0
    again = market.sync_bar_store(spark, f"{landed}/part1", store, market.AS_OF).count()
    assert again == 0
    bars.write.parquet(f"{landed}/part2")
    market.sync_bar_store(spark, f"{landed}/part2", store, market.AS_OF)
    stored = spark.read.schema(schemas.BARS).parquet(store)
    assert stored.groupBy("tran_date", "code").count().where("count > 1").count() == 0
    keys = bars.where(F.col("tran_date") > F.lit(dt.date(2023, 1, 1))).select("tran_date", "code").distinct().count()
    assert stored.count() == keys


def test_conform_fills_only_statement_layouts(spark):
    # made-up vendor rows for the test
    perf = spark.createDataFrame(
        [("2024-03-31", "000001", "A", None, None, 1.5)],
        "`最新公告日` string, `代码` string, `简称` string, `行业` string, `每股收益` double, `营业收入` double",
    )
    layout = reports.Layout("performance", reports.PERFORMANCE.columns[:6], True)
    row = reports.conform(perf, layout).first()
    assert row.industry == "" and row.earnings_per_share == 0.0 and row.operating_revenue == 1.5
    assert row.stat_date == dt.date(2024, 3, 31)
    basics = spark.createDataFrame([("000001", "A", None, None)], "`代码` string, `名称` string, `所处行业` string, `净利润` double")
    b = reports.conform(basics, reports.Layout("basics", reports.BASICS.columns[:4], False), dt.date(2024, 1, 2)).first()
    assert b.industry is None and b.revenue is None and b.stat_date == dt.date(2024, 1, 2)
    bars = spark.createDataFrame(
        [("2024-01-02", "000089", 1.0, 2.0, 3.0, 0.5, 10.0, 1.0, 0.1, None)],
        "`日期` string, `股票代码` string, `开盘` double, `收盘` double, `最高` double, `最低` double, "
        "`成交量` double, `振幅` double, `涨跌幅` double, `换手率` double",
    )
    r = reports.conform(bars, reports.DAILY_BARS).first()
    assert (r.open, r.close, r.high, r.low) == (1.0, 2.0, 3.0, 0.5) and r.turnover_rate is None
