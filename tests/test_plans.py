"""Guards on physical plan shapes that matter at scale."""

from kestrel.plans import market, ops, ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readiness_filters_reach_the_scans(spark, data_dir):
    plan = _plan(ops.partition_readiness(spark, data_dir))
    for col in ("tran_date", "stat_date", "rpt_date", "ctime", "statime", "logtime"):
        assert f"GreaterThanOrEqual({col}" in plan, col


def test_top_holders_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(market.top_holders(spark, data_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_rating_counts_combine_map_side(spark, data_dir):
    plan = _plan(ratings.rating_pmf(spark, data_dir))
    assert "partial_count" in plan and "ReadSchema: struct<item_id:bigint,rating:int>" in plan
