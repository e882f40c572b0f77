"""Distribution jobs over movie ratings: one rating distribution per item.

Every job starts from the per-(item, rating) counts, an aggregate that combines
map-side, so a very popular item costs one partial row per task. Everything after
that works on at most (items x rating values) rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.mathx import log_binomial_coef, log_factorial
from kestrel.operators import distributions as D
from kestrel.sources.tables import read_table

KEY = ["item_id"]
REFERENCE_ITEM = 50
CDF_PROBES = (0.5, 1.0, 2.5, 3.0, 4.99, 5.0, 7.0)
PERCENTILES = (0.1, 0.5, 0.9)
# Item-quality hypotheses: P(rating 1..5 | hypothesis).
QUALITY_HYPOTHESES = {
    "low": (0.30, 0.30, 0.20, 0.15, 0.05),
    "mid": (0.10, 0.20, 0.40, 0.20, 0.10),
    "high": (0.02, 0.08, 0.20, 0.35, 0.35),
}
RECENT_FROM_TS = 1709251200  # 2024-03-01 00:00 UTC


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.value_counts(_ratings(spark, data_dir), KEY, "rating")


def _pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).withColumn("prob", F.col("n") / F.col("total"))


def _cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cdf(_counts(spark, data_dir), KEY, "rating")


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: count of each rating value, the item's total and its largest count."""
    return _counts(spark, data_dir).select("item_id", "rating", "n", "total", "max_n")


def rating_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item rating probabilities, summing to 1."""
    return _pmf(spark, data_dir).select("item_id", "rating", "prob")


def rating_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item cumulative share of ratings in value order."""
    return _cdf(spark, data_dir).select("item_id", "rating", "cum_prob")


def cdf_to_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item probabilities recovered as first differences of the cumulative distribution."""
    return D.cdf_to_pmf(rating_cdf(spark, data_dir), KEY, "rating").select("item_id", "rating", "prob")


def cdf_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(rating <= x) for every item and each probe x (0 below the item's smallest rating)."""
    cdf = rating_cdf(spark, data_dir)
    probes = cdf.select("item_id").distinct().withColumn("x", F.explode(F.array(*[F.lit(x) for x in CDF_PROBES])))
    found = D.asof_lookup(probes, cdf, KEY, "x", "rating", ["cum_prob"])
    return found.select("item_id", "x", F.coalesce("cum_prob", F.lit(0.0)).alias("prob"))


def rating_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item the smallest rating whose cumulative share reaches p, for p in 0.1, 0.5, 0.9."""
    return D.percentiles(_counts(spark, data_dir), KEY, "rating", PERCENTILES).select(
        "item_id", "p", F.col("rating").alias("value")
    )


def credible_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central 90% interval of each item's ratings: percentiles 0.05 and 0.95."""
    long = D.percentiles(_counts(spark, data_dir), KEY, "rating", (0.05, 0.95))
    return long.groupBy("item_id").agg(
        F.max(F.when(F.col("p") == 0.05, F.col("rating"))).alias("low"),
        F.max(F.when(F.col("p") == 0.95, F.col("rating"))).alias("high"),
    )


def pmf_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item mean, population variance, variance about 3 and mode (ties to the larger rating)."""
    return D.moments(_pmf(spark, data_dir), KEY, "rating", about=3.0).select(
        "item_id", "mean", "variance", F.col("var_about").alias("var_about_3"), "mode"
    )


def tail_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, probability of a rating strictly above and strictly below 3."""
    return D.tail_probability(_pmf(spark, data_dir), KEY, "rating", 3).select("item_id", "p_greater", "p_less")


def _reference(pmf: DataFrame) -> DataFrame:
    return pmf.where(F.col("item_id") == REFERENCE_ITEM).select("rating", "prob")


def pmf_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item: P(A < B), P(A = B), P(A > B) against an independent rating B of item 50."""
    pmf = _pmf(spark, data_dir).select("item_id", "rating", "prob")
    return D.compare_with(pmf, _reference(pmf), KEY, "rating").select("item_id", "p_less", "p_equal", "p_greater")


def pmf_convolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of item rating plus and minus an independent item-50 rating."""
    pmf = _pmf(spark, data_dir).select("item_id", "rating", "prob")
    ref = _reference(pmf)
    parts = [
        D.convolve(pmf, ref, KEY, "rating", op).withColumn("op", F.lit(op)) for op in ("add", "sub")
    ]
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("prob") > 0).select("item_id", "op", F.col("value").cast("int").alias("value"), "prob")


def pmf_affine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two remappings of each item's ratings: r * 0.5 - 1, and floor(r / 2); merged values add."""
    pmf = _pmf(spark, data_dir)
    half = D.remap(pmf, KEY, F.col("rating").cast("double") * 0.5 - 1.0).withColumn("transform", F.lit("half_minus_1"))
    bucket = D.remap(pmf, KEY, F.floor(F.col("rating") / 2).cast("double")).withColumn("transform", F.lit("bucket"))
    return half.unionByName(bucket).select("item_id", "transform", "value", "prob")


def max_of_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDF of the best of three independent ratings per item: cum_prob cubed."""
    return rating_cdf(spark, data_dir).select("item_id", "rating", F.pow("cum_prob", 3).alias("cum_prob_max"))


def pmf_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture of per-occupation rating distributions weighted by occupation share of raters."""
    viewers = read_table(spark, data_dir, "viewers")
    ratings = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    per_occ = D.value_counts(ratings.join(viewers.select("user_id", "occupation"), "user_id"), ["occupation"], "rating")
    weights = viewers.groupBy("occupation").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "weight", F.col("_c") / F.sum("_c").over(Window.partitionBy())
    )
    return (
        per_occ.join(weights, "occupation")
        .groupBy("rating")
        .agg(F.sum(F.col("weight") * F.col("n") / F.col("total")).alias("prob"))
    )


def joint_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent joint distribution of each item's rating with item 50's rating."""
    pmf = _pmf(spark, data_dir).select("item_id", "rating", "prob")
    return D.joint(pmf, _reference(pmf), KEY, "rating").select("item_id", "a", "b", "prob")


def marginal_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginal rating distribution, and rating distribution given each rater gender."""
    viewers = read_table(spark, data_dir, "viewers").where(F.col("gender").isNotNull())
    rows = _ratings(spark, data_dir).where(F.col("rating").isNotNull()).join(viewers.select("user_id", "gender"), "user_id")
    counts = rows.groupBy("gender", "rating").agg(F.count(F.lit(1)).alias("n"))
    marginal = (
        counts.groupBy("rating").agg(F.sum("n").alias("n"))
        .withColumn("prob", F.col("n") / F.sum("n").over(Window.partitionBy()))
        .select(F.lit("marginal").alias("kind"), F.lit(None).cast("string").alias("gender"), "rating", "prob")
    )
    conditional = D.normalize(counts, ["gender"]).select(F.lit("conditional").alias("kind"), "gender", "rating", "prob")
    return marginal.unionByName(conditional).where(F.col("prob") > 0)


def highest_density_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item the most probable ratings that together reach 90% of the mass."""
    hds = D.highest_density_set(_counts(spark, data_dir), KEY, "rating", 0.9)
    return hds.select("item_id", "rating", F.col("rank").cast("int").alias("rank"), (F.col("n") / F.col("total")).alias("prob"))


def _hypotheses(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    rows = [(h, r + 1, p) for h, ps in QUALITY_HYPOTHESES.items() for r, p in enumerate(ps)]
    like = spark.createDataFrame(rows, "hypothesis string, rating int, like double")
    prior = spark.createDataFrame([(h, 1.0 / len(QUALITY_HYPOTHESES)) for h in QUALITY_HYPOTHESES], "hypothesis string, prior double")
    return like, prior


def _log_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    like, prior = _hypotheses(spark)
    obs = _counts(spark, data_dir).select("item_id", "rating", "n")
    return D.bayes_update(obs, like, prior, KEY, "rating")


def bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior over the three quality hypotheses from all of each item's ratings, with evidence."""
    post = D.normalize_log(_log_posterior(spark, data_dir), KEY)
    return post.select("item_id", "hypothesis", "posterior", "log_evidence")


def bayes_log_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised log posterior scaled so the best hypothesis is 0; ruled-out ones dropped."""
    lp = _log_posterior(spark, data_dir).where("possible")
    scaled = lp.withColumn("log_post", F.col("log_post") - F.max("log_post").over(Window.partitionBy(*KEY)))
    return scaled.select("item_id", "hypothesis", "log_post", F.exp("log_post").alias("prob"))


def posterior_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probabilities as odds (p = 1 is infinite) and the odds back as probabilities."""
    post = bayes_update(spark, data_dir).where(F.col("posterior") != 0)
    odds = F.when(F.col("posterior") == 1.0, F.lit(float("inf"))).otherwise(F.col("posterior") / (1 - F.col("posterior")))
    back = F.when(F.col("odds") == float("inf"), F.lit(1.0)).otherwise(F.col("odds") / (1 + F.col("odds")))
    return post.withColumn("odds", odds).select("item_id", "hypothesis", "odds", back.alias("prob_back"))


def beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, Beta posterior of a rating of 4 or more from a uniform prior, on 101 points."""
    r = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    params = r.groupBy("item_id").agg(
        (1.0 + F.count_if(F.col("rating") >= 4)).alias("alpha"),
        (1.0 + F.count_if(F.col("rating") <= 3)).alias("beta"),
    ).withColumn("mean", F.col("alpha") / (F.col("alpha") + F.col("beta")))
    grid = D.beta_grid(params, KEY, 101)
    return grid.select("item_id", F.col("i").cast("int").alias("i"), "x", "alpha", "beta", "mean", "prob")


def beta_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the chance that its share of ratings of 4 or more is at most x, from a Beta posterior with a
    0.5 prior, on 101 points."""
    params = _ratings(spark, data_dir).groupBy("item_id").agg(
        (0.5 + F.count_if(F.col("rating") >= 4)).cast("double").alias("alpha"), (0.5 + F.count_if(F.col("rating") <= 3)).cast("double").alias("beta"))
    return D.beta_cdf_grid(params, KEY).select("item_id", F.col("i").cast("int").alias("i"), "x", "alpha", "beta", "cum_prob", "prob")


def dirichlet_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item Dirichlet posterior over ratings 1..5: predictive and marginal Beta parameters."""
    counts = _counts(spark, data_dir).select("item_id", "rating", "n")
    grid = counts.select("item_id").distinct().withColumn("rating", F.explode(F.sequence(F.lit(1), F.lit(5))))
    full = grid.join(counts, ["item_id", "rating"], "left").withColumn("alpha", 1.0 + F.coalesce(F.col("n"), F.lit(0)))
    a0 = F.sum("alpha").over(Window.partitionBy(*KEY))
    return full.select(
        "item_id", "rating", "alpha", (a0 - F.col("alpha")).alias("beta_rest"), (F.col("alpha") / a0).alias("predictive")
    )


def interpolate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear lookup on each item's (rating, cum_prob) curve, forward and inverse, clamped."""
    cdf = rating_cdf(spark, data_dir).select("item_id", F.col("rating").cast("double").alias("r"), "cum_prob")
    items = cdf.select("item_id").distinct()

    def lookup(xcol: str, ycol: str, probes: tuple[float, ...], direction: str) -> DataFrame:
        pr = items.withColumn("probe", F.explode(F.array(*[F.lit(float(x)) for x in probes])))
        curve = cdf.select("item_id", F.col(xcol).alias("cx"), F.col(ycol).alias("cy"))
        lo = D.asof_lookup(pr, curve, KEY, "probe", "cx", ["cx", "cy"], backward=True, prefix="lo_")
        both = D.asof_lookup(lo, curve, KEY, "probe", "cx", ["cx", "cy"], backward=False, prefix="hi_")
        frac = (F.col("probe") - F.col("lo_cx")) / (F.col("hi_cx") - F.col("lo_cx"))
        result = (
            F.when(F.col("lo_cx").isNull(), F.col("hi_cy"))
            .when(F.col("hi_cx").isNull(), F.col("lo_cy"))
            .when(F.col("hi_cx") == F.col("lo_cx"), F.col("lo_cy"))
            .otherwise(F.col("lo_cy") + (F.col("hi_cy") - F.col("lo_cy")) * frac)
        )
        return both.select("item_id", F.lit(direction).alias("direction"), "probe", result.alias("result"))

    fwd = lookup("r", "cum_prob", (0.0, 1.5, 2.25, 4.5, 6.0), "forward")
    rev = lookup("cum_prob", "r", (0.1, 0.5, 0.9), "reverse")
    return fwd.unionByName(rev)


def _split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    recent = F.col("ts") >= RECENT_FROM_TS
    return r.groupBy("item_id", "rating").agg(
        F.count_if(recent).alias("recent"), F.count_if(~recent).alias("older")
    )


def hist_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent minus older rating histogram per item; zero and negative counts stay."""
    return _split_counts(spark, data_dir).select("item_id", "rating", (F.col("recent") - F.col("older")).alias("diff"))


def hist_is_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: is every older rating count at most the recent count of that rating?"""
    return _split_counts(spark, data_dir).groupBy("item_id").agg(
        F.bool_and(F.col("older") <= F.col("recent")).alias("is_subset")
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of rater age per occupation at every whole year 0..100."""
    viewers = read_table(spark, data_dir, "viewers")
    kde = D.gaussian_kde(viewers, ["occupation"], "age", [float(x) for x in range(101)])
    return kde.select("occupation", F.col("x").cast("int").alias("x"), "density")


def fit_parametric_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian fitted to each item's ratings, as a normalised 201-point grid over +/- 4 deviations."""
    g = D.gaussian_grid_pmf(_ratings(spark, data_dir), KEY, "rating", 201, 4.0)
    return g.select("item_id", F.col("j").cast("int").alias("j"), "x", "prob")


def fit_arrival_pmfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, exponential and uniform distributions of the gaps between ratings, and a Poisson
    distribution of ratings per day."""
    fitted = D.arrival_pmfs(_ratings(spark, data_dir), "item_id", "ts")
    return fitted.select("item_id", "family", F.col("j").cast("int").alias("j"), "lam", "x", "prob")


def score_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pause between an item's ratings, scored by how likely one as short is: near 1 is a long silence."""
    gaps = D.event_gaps(_ratings(spark, data_dir), "item_id", "ts")
    scored = gaps.join(gaps.groupBy("item_id").agg((1 / F.avg("gap_days")).alias("lam")), "item_id")
    passed = F.col("lam") * F.col("gap_days")
    return scored.select("item_id", "ts", "gap_days", "lam", (F.col("lam") * F.exp(-passed)).alias("density"), (-F.expm1(-passed)).alias("cum_prob"))


def score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial and Poisson log-likelihood of each item's counts against pooled rates."""
    r = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    per = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") >= 4).alias("k"))
    pooled = per.agg((F.sum("k") / F.sum("n")).alias("p"), F.avg("n").alias("lam")).first()
    p, lam = float(pooled["p"]), float(pooled["lam"])

    def times_log(x, y: float):
        # x * ln(y), with 0 * ln(0) taken as 0
        if y > 0:
            return F.when(x == 0, F.lit(0.0)).otherwise(x * F.lit(math.log(y)))
        return F.when(x == 0, F.lit(0.0))

    k_term = times_log(F.col("k"), p)
    nk = F.col("n") - F.col("k")
    q_term = times_log(nk, 1 - p)
    log_binom = log_binomial_coef(F.col("n"), F.col("k")) + k_term + q_term
    log_poisson = F.col("n") * F.lit(math.log(lam)) - F.lit(lam) - log_factorial(F.col("n"))
    return per.select("item_id", "n", "k", log_binom.alias("log_binom"), log_poisson.alias("log_poisson"))


def weighted_sample(spark: SparkSession, data_dir: str, seed: int = 42, draws: int = 5) -> DataFrame:
    """Five ratings per item drawn with replacement in proportion to their frequency.

    Each draw's uniform number is a hash of (seed, item, draw), so the sample does not
    depend on partitioning; the drawn value is found by an as-of lookup in the item's CDF.
    """
    cdf = rating_cdf(spark, data_dir)
    u = F.xxhash64(F.lit(seed), F.col("item_id"), F.col("draw")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(
        float(1 << 53)
    )
    probes = cdf.select("item_id").distinct().withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn("u", u)
    picked = D.asof_lookup(probes, cdf.select("item_id", "cum_prob", "rating"), KEY, "u", "cum_prob", ["rating"], backward=False)
    return picked.select("item_id", F.col("draw").cast("int").alias("draw"), "rating")


_COUNTS = """counts AS (
  SELECT item_id, rating, count(*) AS n,
         CAST(sum(count(*)) OVER (PARTITION BY item_id) AS BIGINT) AS total,
         CAST(max(count(*)) OVER (PARTITION BY item_id) AS BIGINT) AS max_n
  FROM ratings WHERE rating IS NOT NULL GROUP BY item_id, rating)"""
_PMF = _COUNTS + """, pmf AS (SELECT item_id, rating, n / total AS prob FROM counts)"""
_CDF = _COUNTS + """, cdf AS (
  SELECT item_id, rating, sum(n) OVER (PARTITION BY item_id ORDER BY rating) / total AS cum_prob,
         CAST(sum(n) OVER (PARTITION BY item_id ORDER BY rating) AS BIGINT) AS cum_n, total FROM counts)"""

RATING_VALUE_COUNTS_SQL = f"WITH {_COUNTS} SELECT item_id, rating, n, total, max_n FROM counts"
RATING_PMF_SQL = f"WITH {_PMF} SELECT item_id, rating, prob FROM pmf"
RATING_CDF_SQL = f"WITH {_CDF} SELECT item_id, rating, cum_prob FROM cdf"
CDF_TO_PMF_SQL = f"""WITH {_CDF}
SELECT item_id, rating, cum_prob - coalesce(lag(cum_prob) OVER (PARTITION BY item_id ORDER BY rating), 0) AS prob FROM cdf"""
CDF_LOOKUP_SQL = f"""WITH {_CDF}, probes AS (SELECT unnest([0.5, 1, 2.5, 3, 4.99, 5, 7])::DOUBLE AS x)
SELECT i.item_id, p.x, coalesce((SELECT max(c.cum_prob) FROM cdf c WHERE c.item_id = i.item_id AND c.rating <= p.x), 0) AS prob
FROM (SELECT DISTINCT item_id FROM counts) i, probes p"""


def _pct_sql(p: str) -> str:
    return f"min(CASE WHEN cum_n >= CAST({p} AS DECIMAL(20,6)) * total THEN rating END)"


RATING_PERCENTILE_SQL = f"""WITH {_CDF}, ps AS (SELECT unnest([0.1, 0.5, 0.9])::DOUBLE AS p)
SELECT item_id, p, min(CASE WHEN cum_n >= CAST(p AS DECIMAL(20,6)) * total THEN rating END) AS value
FROM cdf, ps GROUP BY item_id, p"""
CREDIBLE_INTERVAL_SQL = f"""WITH {_CDF}
SELECT item_id, {_pct_sql('0.05')} AS low, {_pct_sql('0.95')} AS high FROM cdf GROUP BY item_id"""
PMF_MOMENTS_SQL = f"""WITH {_PMF},
m AS (SELECT item_id, sum(prob * rating) AS mean, arg_max(rating, (prob, rating)) AS mode FROM pmf GROUP BY item_id)
SELECT p.item_id, m.mean, sum(p.prob * (p.rating - m.mean) ^ 2) AS variance,
       sum(p.prob * (p.rating - 3) ^ 2) AS var_about_3, m.mode
FROM pmf p JOIN m ON p.item_id = m.item_id GROUP BY p.item_id, m.mean, m.mode"""
TAIL_PROBABILITY_SQL = f"""WITH {_PMF}
SELECT item_id, coalesce(sum(CASE WHEN rating > 3 THEN prob END), 0) AS p_greater,
       coalesce(sum(CASE WHEN rating < 3 THEN prob END), 0) AS p_less FROM pmf GROUP BY item_id"""
PMF_COMPARE_SQL = f"""WITH {_PMF}, b AS (SELECT rating, prob FROM pmf WHERE item_id = 50)
SELECT a.item_id, sum(CASE WHEN a.rating < b.rating THEN a.prob * b.prob ELSE 0 END) AS p_less,
       sum(CASE WHEN a.rating = b.rating THEN a.prob * b.prob ELSE 0 END) AS p_equal,
       sum(CASE WHEN a.rating > b.rating THEN a.prob * b.prob ELSE 0 END) AS p_greater
FROM pmf a, b GROUP BY a.item_id"""
PMF_CONVOLVE_SQL = f"""WITH {_PMF}, b AS (SELECT rating, prob FROM pmf WHERE item_id = 50)
SELECT * FROM (
  SELECT a.item_id, 'add' AS op, a.rating + b.rating AS value, sum(a.prob * b.prob) AS prob FROM pmf a, b GROUP BY 1, 2, 3
  UNION ALL
  SELECT a.item_id, 'sub', a.rating - b.rating, sum(a.prob * b.prob) FROM pmf a, b GROUP BY 1, 2, 3) WHERE prob > 0"""
PMF_AFFINE_SQL = f"""WITH {_PMF}
SELECT item_id, 'half_minus_1' AS transform, rating * 0.5 - 1.0 AS value, sum(prob) AS prob FROM pmf GROUP BY 1, 2, 3
UNION ALL
SELECT item_id, 'bucket', CAST(floor(rating / 2) AS DOUBLE), sum(prob) FROM pmf GROUP BY 1, 2, 3"""
MAX_OF_K_SQL = f"WITH {_CDF} SELECT item_id, rating, cum_prob ^ 3 AS cum_prob_max FROM cdf"
PMF_MIXTURE_SQL = """WITH rv AS (SELECT r.rating, v.occupation FROM ratings r JOIN viewers v ON r.user_id = v.user_id
                    WHERE r.rating IS NOT NULL),
comp AS (SELECT occupation, rating, count(*) / sum(count(*)) OVER (PARTITION BY occupation) AS p FROM rv GROUP BY 1, 2),
w AS (SELECT occupation, count(*) / sum(count(*)) OVER () AS weight FROM viewers GROUP BY 1)
SELECT rating, sum(weight * p) AS prob FROM comp JOIN w ON comp.occupation = w.occupation GROUP BY rating"""
JOINT_PMF_SQL = f"""WITH {_PMF}, b AS (SELECT rating, prob FROM pmf WHERE item_id = 50)
SELECT a.item_id, a.rating AS a, b.rating AS b, a.prob * b.prob AS prob FROM pmf a, b"""
MARGINAL_CONDITIONAL_SQL = """WITH rv AS (SELECT r.rating, v.gender FROM ratings r JOIN viewers v ON r.user_id = v.user_id
                    WHERE r.rating IS NOT NULL AND v.gender IS NOT NULL),
c AS (SELECT gender, rating, count(*) AS n FROM rv GROUP BY 1, 2)
SELECT * FROM (
  SELECT 'marginal' AS kind, CAST(NULL AS VARCHAR) AS gender, rating, sum(n) / sum(sum(n)) OVER () AS prob FROM c GROUP BY rating
  UNION ALL
  SELECT 'conditional', gender, rating, n / sum(n) OVER (PARTITION BY gender) FROM c) WHERE prob > 0"""
HIGHEST_DENSITY_SET_SQL = f"""WITH {_COUNTS},
r AS (SELECT item_id, rating, n, total,
        row_number() OVER (PARTITION BY item_id ORDER BY n DESC, rating DESC) AS rank,
        coalesce(sum(n) OVER (PARTITION BY item_id ORDER BY n DESC, rating DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM counts)
SELECT item_id, rating, CAST(rank AS INTEGER) AS rank, n / total AS prob FROM r
WHERE before < CAST(0.9 AS DECIMAL(20,6)) * total"""
_HYP = """hyp AS (SELECT * FROM (VALUES
  ('low', 1, 0.30), ('low', 2, 0.30), ('low', 3, 0.20), ('low', 4, 0.15), ('low', 5, 0.05),
  ('mid', 1, 0.10), ('mid', 2, 0.20), ('mid', 3, 0.40), ('mid', 4, 0.20), ('mid', 5, 0.10),
  ('high', 1, 0.02), ('high', 2, 0.08), ('high', 3, 0.20), ('high', 4, 0.35), ('high', 5, 0.35)
) t(hypothesis, rating, lik)),
lp AS (SELECT c.item_id, h.hypothesis, ln(1.0 / 3) + sum(c.n * ln(h.lik)) AS log_post
       FROM counts c JOIN hyp h ON c.rating = h.rating GROUP BY 1, 2)"""
BAYES_UPDATE_SQL = f"""WITH {_COUNTS}, {_HYP},
m AS (SELECT item_id, max(log_post) AS mx, sum(exp(log_post - max(log_post) OVER (PARTITION BY item_id))) AS s FROM lp GROUP BY item_id, log_post),
agg AS (SELECT item_id, max(log_post) AS mx FROM lp GROUP BY item_id),
se AS (SELECT lp.item_id, sum(exp(lp.log_post - agg.mx)) AS s FROM lp JOIN agg ON lp.item_id = agg.item_id GROUP BY lp.item_id)
SELECT lp.item_id, lp.hypothesis, exp(lp.log_post - agg.mx) / se.s AS posterior, agg.mx + ln(se.s) AS log_evidence
FROM lp JOIN agg ON lp.item_id = agg.item_id JOIN se ON lp.item_id = se.item_id"""
BAYES_LOG_UPDATE_SQL = f"""WITH {_COUNTS}, {_HYP}
SELECT item_id, hypothesis, log_post - max(log_post) OVER (PARTITION BY item_id) AS log_post,
       exp(log_post - max(log_post) OVER (PARTITION BY item_id)) AS prob FROM lp"""
POSTERIOR_ODDS_SQL = f"""WITH b AS ({BAYES_UPDATE_SQL})
SELECT item_id, hypothesis,
  CASE WHEN posterior = 1 THEN 'Infinity'::DOUBLE ELSE posterior / (1 - posterior) END AS odds,
  CASE WHEN posterior = 1 THEN 1.0 ELSE (posterior / (1 - posterior)) / (1 + posterior / (1 - posterior)) END AS prob_back
FROM b WHERE posterior <> 0"""
DIRICHLET_POSTERIOR_SQL = f"""WITH {_COUNTS},
g AS (SELECT i.item_id, r.rating FROM (SELECT DISTINCT item_id FROM counts) i, (SELECT unnest([1, 2, 3, 4, 5]) AS rating) r),
a AS (SELECT g.item_id, CAST(g.rating AS INTEGER) AS rating, 1.0 + coalesce(c.n, 0) AS alpha
      FROM g LEFT JOIN counts c ON g.item_id = c.item_id AND g.rating = c.rating)
SELECT item_id, rating, alpha, sum(alpha) OVER (PARTITION BY item_id) - alpha AS beta_rest,
       alpha / sum(alpha) OVER (PARTITION BY item_id) AS predictive FROM a"""
_SPLIT = """split AS (SELECT item_id, rating, count(*) FILTER (WHERE ts >= 1709251200) AS recent,
                 count(*) FILTER (WHERE ts < 1709251200) AS older
          FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2)"""
HIST_SUBTRACT_SQL = f"WITH {_SPLIT} SELECT item_id, rating, recent - older AS diff FROM split"
HIST_IS_SUBSET_SQL = f"WITH {_SPLIT} SELECT item_id, bool_and(older <= recent) AS is_subset FROM split GROUP BY item_id"
KERNEL_DENSITY_SQL = """WITH s AS (SELECT occupation, age FROM viewers WHERE age IS NOT NULL),
st AS (SELECT occupation, count(*) AS n, stddev_samp(age) * pow(count(*), -0.2) AS bw FROM s GROUP BY 1
       HAVING count(*) >= 2 AND stddev_samp(age) > 0),
g AS (SELECT unnest(range(0, 101)) AS x)
SELECT st.occupation, CAST(g.x AS INTEGER) AS x,
       sum(exp(-0.5 * ((g.x - s.age) / st.bw) ^ 2) / sqrt(2 * pi())) / (st.n * st.bw) AS density
FROM st JOIN s ON st.occupation = s.occupation, g GROUP BY st.occupation, g.x, st.n, st.bw"""
FIT_PARAMETRIC_PMF_SQL = """WITH f AS (SELECT item_id, avg(rating) AS mu, stddev_samp(rating) AS sd FROM ratings
           WHERE rating IS NOT NULL GROUP BY item_id HAVING count(*) >= 2 AND stddev_samp(rating) > 0),
g AS (SELECT f.*, j, mu - 4 * sd + j * 8 * sd / 200 AS x FROM f, (SELECT unnest(range(0, 201)) AS j) t),
d AS (SELECT *, exp(-0.5 * ((x - mu) / sd) ^ 2) AS dens FROM g)
SELECT item_id, CAST(j AS INTEGER) AS j, x, dens / sum(dens) OVER (PARTITION BY item_id) AS prob FROM d"""
BETA_POSTERIOR_SQL = """WITH p AS (SELECT item_id, 1.0 + count(*) FILTER (WHERE rating >= 4) AS alpha,
                  1.0 + count(*) FILTER (WHERE rating <= 3) AS beta FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
g AS (SELECT p.*, CAST(i AS INTEGER) AS i, i / 100.0 AS x FROM p, (SELECT unnest(range(0, 101)) AS i) t),
l AS (SELECT *, (CASE WHEN alpha = 1 THEN 0 WHEN x > 0 THEN (alpha - 1) * ln(x) END)
              + (CASE WHEN beta = 1 THEN 0 WHEN x < 1 THEN (beta - 1) * ln(1 - x) END) AS ld FROM g),
d AS (SELECT *, coalesce(exp(ld - max(ld) OVER (PARTITION BY item_id)), 0) AS dens FROM l)
SELECT item_id, i, x, alpha, beta, alpha / (alpha + beta) AS mean, dens / sum(dens) OVER (PARTITION BY item_id) AS prob FROM d"""
SCORE_COUNTS_SQL = """WITH per AS (SELECT item_id, count(*) AS n, count(*) FILTER (WHERE rating >= 4) AS k
             FROM ratings WHERE rating IS NOT NULL GROUP BY 1),
pool AS (SELECT sum(k) / sum(n) AS p, avg(n) AS lam FROM per)
SELECT item_id, n, k,
  lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
  + CASE WHEN k = 0 THEN 0 ELSE k * ln(p) END + CASE WHEN n - k = 0 THEN 0 ELSE (n - k) * ln(1 - p) END AS log_binom,
  n * ln(lam) - lam - lgamma(n + 1) AS log_poisson
FROM per, pool"""
INTERPOLATE_LOOKUP_SQL = f"""WITH {_CDF},
items AS (SELECT DISTINCT item_id FROM cdf),
pr AS (SELECT item_id, 'forward' AS direction, x AS probe FROM items, (SELECT unnest([0, 1.5, 2.25, 4.5, 6])::DOUBLE AS x) t
       UNION ALL SELECT item_id, 'reverse', y FROM items, (SELECT unnest([0.1, 0.5, 0.9])::DOUBLE AS y) t),
curve AS (SELECT item_id, 'forward' AS direction, CAST(rating AS DOUBLE) AS cx, cum_prob AS cy FROM cdf
          UNION ALL SELECT item_id, 'reverse', cum_prob, CAST(rating AS DOUBLE) FROM cdf),
lo AS (SELECT pr.*, (SELECT arg_max(c.cy, c.cx) FROM curve c WHERE c.item_id = pr.item_id AND c.direction = pr.direction AND c.cx <= pr.probe) AS lo_y,
              (SELECT max(c.cx) FROM curve c WHERE c.item_id = pr.item_id AND c.direction = pr.direction AND c.cx <= pr.probe) AS lo_x,
              (SELECT arg_min(c.cy, c.cx) FROM curve c WHERE c.item_id = pr.item_id AND c.direction = pr.direction AND c.cx >= pr.probe) AS hi_y,
              (SELECT min(c.cx) FROM curve c WHERE c.item_id = pr.item_id AND c.direction = pr.direction AND c.cx >= pr.probe) AS hi_x
       FROM pr)
SELECT item_id, direction, probe,
  CASE WHEN lo_x IS NULL THEN hi_y WHEN hi_x IS NULL THEN lo_y WHEN hi_x = lo_x THEN lo_y
       ELSE lo_y + (hi_y - lo_y) * (probe - lo_x) / (hi_x - lo_x) END AS result FROM lo"""

SCORE_RATING_GAPS_SQL = """WITH t AS (SELECT DISTINCT item_id, ts FROM ratings),
g AS (SELECT item_id, ts, (ts - lag(ts) OVER (PARTITION BY item_id ORDER BY ts)) / 86400.0 AS gap_days FROM t QUALIFY gap_days IS NOT NULL),
l AS (SELECT *, 1 / avg(gap_days) OVER (PARTITION BY item_id) AS lam FROM g)
SELECT item_id, ts, CAST(gap_days AS DOUBLE) AS gap_days, lam, lam * exp(-lam * gap_days) AS density, 1 - exp(-lam * gap_days) AS cum_prob FROM l"""
