import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.scan import (
    with_global_running_sums,
    with_next,
    with_running_product,
    with_running_sums,
)


def _series(spark):
    # made-up daily factors for two keys over several months, one key much longer than the other
    rows = []
    for i in range(400):
        rows.append(("hot", dt.date(2023, 1, 1) + dt.timedelta(days=i), 1.0 + ((i * 37) % 11 - 5) / 1000.0))
    for i in range(0, 60, 7):
        rows.append(("cold", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0 + i / 1000.0))
    return spark.createDataFrame(rows, "k string, d date, f double"), rows


def test_running_product_and_sums_cross_buckets(spark):
    df, rows = _series(spark)
    bucket = F.trunc("d", "month")
    prod = {(r.k, r.d): r.p for r in with_running_product(df, ["k"], "d", F.col("f"), "p", bucket).collect()}
    sums = {(r.k, r.d): r.cum_f for r in with_running_sums(df, ["k"], "d", ["f"], bucket).collect()}
    for key in ("hot", "cold"):
        series = sorted((d, f) for k, d, f in rows if k == key)
        p = s = 0.0
        p = 1.0
        for d, f in series:
            p *= f
            s += f
            assert math.isclose(prod[(key, d)], p, rel_tol=1e-12)
            assert math.isclose(sums[(key, d)], s, rel_tol=1e-12)


def test_next_row_crosses_empty_months(spark):
    rows = [("a", dt.date(2024, 1, 30), 1.0), ("a", dt.date(2024, 4, 2), 2.0), ("a", dt.date(2024, 4, 9), 3.0), ("b", dt.date(2024, 1, 1), 9.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = {(r.k, r.d): (r.next_d, r.next_v) for r in with_next(df, ["k"], "d", ["v"], F.trunc("d", "month")).collect()}
    assert got[("a", dt.date(2024, 1, 30))] == (dt.date(2024, 4, 2), 2.0)
    assert got[("a", dt.date(2024, 4, 2))] == (dt.date(2024, 4, 9), 3.0)
    assert got[("a", dt.date(2024, 4, 9))] == (None, None) and got[("b", dt.date(2024, 1, 1))] == (None, None)


def test_global_running_sums_match_cumsum(spark):
    vals = [((i * 7919) % 3001, float(i % 13)) for i in range(3000)]  # distinct order keys
    df = spark.createDataFrame(vals, "o long, v double")
    got = sorted((r.o, r.cum_v) for r in with_global_running_sums(df, ["o"], ["v"], partitions=7).collect())
    order = sorted(vals)
    want = np.cumsum([v for _, v in order])
    assert np.allclose([c for _, c in got], want)


@pytest.mark.parametrize("name", ["rating_pmf", "fill_daily_gaps", "top_holders", "kfold_split", "per_user_holdout"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    from kestrel.plans import market, nav, ratings, splits

    job = {"rating_pmf": ratings.rating_pmf, "fill_daily_gaps": nav.fill_daily_gaps, "top_holders": market.top_holders,
           "kfold_split": splits.kfold_split, "per_user_holdout": splits.per_user_holdout}[name]

    def rows(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(tuple((v is None, v) for v in r) for r in job(spark, data_dir).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(1) == rows(13)
