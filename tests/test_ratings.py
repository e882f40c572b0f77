import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ratings as R
from tests.oracle import assert_matches

CASES = [
    (R.rating_value_counts, R.RATING_VALUE_COUNTS_SQL),
    (R.rating_pmf, R.RATING_PMF_SQL),
    (R.rating_cdf, R.RATING_CDF_SQL),
    (R.cdf_to_pmf, R.CDF_TO_PMF_SQL),
    (R.cdf_lookup, R.CDF_LOOKUP_SQL),
    (R.rating_percentile, R.RATING_PERCENTILE_SQL),
    (R.credible_interval, R.CREDIBLE_INTERVAL_SQL),
    (R.pmf_moments, R.PMF_MOMENTS_SQL),
    (R.tail_probability, R.TAIL_PROBABILITY_SQL),
    (R.pmf_compare, R.PMF_COMPARE_SQL),
    (R.pmf_convolve, R.PMF_CONVOLVE_SQL),
    (R.pmf_affine, R.PMF_AFFINE_SQL),
    (R.max_of_k, R.MAX_OF_K_SQL),
    (R.pmf_mixture, R.PMF_MIXTURE_SQL),
    (R.joint_pmf, R.JOINT_PMF_SQL),
    (R.marginal_conditional, R.MARGINAL_CONDITIONAL_SQL),
    (R.highest_density_set, R.HIGHEST_DENSITY_SET_SQL),
    (R.bayes_update, R.BAYES_UPDATE_SQL),
    (R.bayes_log_update, R.BAYES_LOG_UPDATE_SQL),
    (R.posterior_odds, R.POSTERIOR_ODDS_SQL),
    (R.dirichlet_posterior, R.DIRICHLET_POSTERIOR_SQL),
    (R.hist_subtract, R.HIST_SUBTRACT_SQL),
    (R.hist_is_subset, R.HIST_IS_SUBSET_SQL),
    (R.kernel_density, R.KERNEL_DENSITY_SQL),
    (R.fit_parametric_pmf, R.FIT_PARAMETRIC_PMF_SQL),
    (R.beta_posterior, R.BETA_POSTERIOR_SQL),
    (R.score_counts, R.SCORE_COUNTS_SQL),
    (R.interpolate_lookup, R.INTERPOLATE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_pmf_sums_to_one_and_cdf_inverts(spark, data_dir):
    pmf = R.rating_pmf(spark, data_dir)
    sums = pmf.groupBy("item_id").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)
    back = {(r.item_id, r.rating): r.prob for r in R.cdf_to_pmf(spark, data_dir).collect()}
    for r in pmf.collect():
        assert abs(back[(r.item_id, r.rating)] - r.prob) < 1e-12


def test_compare_parts_sum_to_one(spark, data_dir):
    for r in R.pmf_compare(spark, data_dir).collect():
        assert abs(r.p_less + r.p_equal + r.p_greater - 1) < 1e-9


def test_weighted_sample_is_stable_and_plausible(spark, data_dir):
    a = sorted(R.weighted_sample(spark, data_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(R.weighted_sample(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    pmf = {(r.item_id, r.rating): r.prob for r in R.rating_pmf(spark, data_dir).collect()}
    for row in a:
        assert (row.item_id, row.rating) in pmf
    items = {k[0] for k in pmf}
    d = len(a)
    assert d == 5 * len(items)
    for value in range(1, 6):
        e = sum(pmf.get((i, value), 0.0) for i in items) / len(items)
        share = sum(1 for r in a if r.rating == value) / d
        assert abs(share - e) <= 4 * math.sqrt(e * (1 - e) / d) + 1e-12
