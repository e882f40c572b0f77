"""Discrete distributions held as long tables: one distribution per key.

A distribution is a table ``(keys..., value, weight)``. Counting, normalising and
moments are grouped aggregates (partial aggregation before the shuffle, so a hot
key costs one combined row per task). Ordered work such as CDFs runs on the
aggregated table, whose size per key is the number of distinct values, not the
number of observations.

Probability thresholds (percentiles, highest-density sets) are compared with
decimal arithmetic against integer counts, so ``p * total`` is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.beta import beta_cdf
from kestrel.functions.mathx import log_factorial, normal_pdf
from kestrel.operators.scan import with_next

_DEC = "decimal(20,6)"


def _keys(keys: Sequence[str] | None) -> list[str]:
    return list(keys or [])


def _exact(p: float) -> Column:
    return F.lit(Decimal(str(p))).cast(_DEC)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys, value, n, total, max_n)`` for every value present; null values are ignored."""
    keys = _keys(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys)
    return counts.withColumn("total", F.sum("n").over(w)).withColumn("max_n", F.max("n").over(w))


def normalize(df: DataFrame, keys: Sequence[str], weight: str = "n", out: str = "prob", fraction: float = 1.0) -> DataFrame:
    """Scale weights so each key's weights sum to ``fraction``; a zero total gives null."""
    total = F.sum(weight).over(Window.partitionBy(*_keys(keys)))
    return df.withColumn(out, F.when(total != 0, F.col(weight) * F.lit(float(fraction)) / total))


def cdf(df: DataFrame, keys: Sequence[str], value: str, weight: str = "n", out: str = "cum_prob") -> DataFrame:
    """Running share of weight in value order per key."""
    keys = _keys(keys)
    run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(weight).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.sum(weight).over(run) / total)


def cdf_to_pmf(df: DataFrame, keys: Sequence[str], value: str, cum: str = "cum_prob", out: str = "prob") -> DataFrame:
    """First differences of a CDF."""
    w = Window.partitionBy(*_keys(keys)).orderBy(value)
    return df.withColumn(out, F.col(cum) - F.lag(cum, 1, 0.0).over(w))


def asof_lookup(
    probes: DataFrame,
    curve: DataFrame,
    keys: Sequence[str],
    probe_x: str,
    curve_x: str,
    cols: Sequence[str],
    backward: bool = True,
    prefix: str = "",
) -> DataFrame:
    """For each probe, columns of the curve row at the largest ``curve_x <= probe_x``
    (``backward``) or the smallest ``curve_x >= probe_x`` (forward); null if none.

    Union-and-window: both sides are stacked per key, ordered by x, and the last (or
    next) curve row is carried to every probe. Linear in the input; no pairs formed.
    """
    keys = _keys(keys)
    pcols = [c for c in probes.columns if c not in keys]
    probe_rank = 1 if backward else 0
    curve_struct = F.struct(*[F.col(c) for c in cols])
    p = probes.select(
        *keys,
        F.col(probe_x).cast("double").alias("_x"),
        F.lit(probe_rank).alias("_ord"),
        F.struct(*[F.col(c) for c in pcols]).alias("_p"),
        F.lit(None).cast(curve.select(curve_struct.alias("s")).schema["s"].dataType).alias("_c"),
    )
    c = curve.select(
        *keys,
        F.col(curve_x).cast("double").alias("_x"),
        F.lit(1 - probe_rank).alias("_ord"),
        F.lit(None).cast(p.schema["_p"].dataType).alias("_p"),
        curve_struct.alias("_c"),
    )
    if backward:
        w = Window.partitionBy(*keys).orderBy("_x", "_ord").rowsBetween(Window.unboundedPreceding, 0)
        found = F.last("_c", ignorenulls=True).over(w)
    else:
        w = Window.partitionBy(*keys).orderBy("_x", "_ord").rowsBetween(0, Window.unboundedFollowing)
        found = F.first("_c", ignorenulls=True).over(w)
    both = c.unionByName(p).withColumn("_found", found).where(F.col("_ord") == probe_rank)
    return both.select(*keys, "_p.*", *[F.col(f"_found.{x}").alias(f"{prefix}{x}") for x in cols])


def percentiles(counts: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], weight: str = "n") -> DataFrame:
    """Per key and p: the smallest value whose cumulative weight reaches ``p * total``.

    No interpolation; ``p`` outside [0, 1] is an error. Returns ``(keys, p, value)``.
    """
    for p in ps:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"percentile rank {p} is outside [0, 1]")
    keys = _keys(keys)
    run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum(weight).over(run)).withColumn(
        "_total", F.sum(weight).over(Window.partitionBy(*keys))
    )
    aggs = [
        F.min(F.when(F.col("_cum").cast(_DEC) >= _exact(p) * F.col("_total").cast(_DEC), F.col(value))).alias(
            f"_p{i}"
        )
        for i, p in enumerate(ps)
    ]
    wide = cum.groupBy(*keys).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"_p{i}").alias(value)) for i, p in enumerate(ps)])
    return wide.select(*keys, F.inline(pairs))


def moments(pmf: DataFrame, keys: Sequence[str], value: str, prob: str = "prob", about: float | None = None) -> DataFrame:
    """Weighted mean, population variance, optional variance about a point, and mode
    (largest probability, ties to the largest value)."""
    keys = _keys(keys)
    x = F.col(value).cast("double")
    mean = pmf.groupBy(*keys).agg(
        F.sum(F.col(prob) * x).alias("mean"),
        F.max(F.struct(F.col(prob), F.col(value))).alias("_mode"),
    )
    aggs = [F.sum(F.col(prob) * F.pow(x - F.col("mean"), 2)).alias("variance")]
    if about is not None:
        aggs.append(F.sum(F.col(prob) * F.pow(x - F.lit(float(about)), 2)).alias("var_about"))
    second = pmf.join(mean.select(*keys, "mean"), keys).groupBy(*keys).agg(*aggs)
    return mean.join(second, keys).select(
        *keys, "mean", "variance", *(["var_about"] if about is not None else []), F.col(f"_mode.{value}").alias("mode")
    )


def tail_probability(pmf: DataFrame, keys: Sequence[str], value: str, threshold: float, prob: str = "prob") -> DataFrame:
    """Mass strictly above and strictly below ``threshold``."""
    return pmf.groupBy(*_keys(keys)).agg(
        F.coalesce(F.sum(F.when(F.col(value) > threshold, F.col(prob))), F.lit(0.0)).alias("p_greater"),
        F.coalesce(F.sum(F.when(F.col(value) < threshold, F.col(prob))), F.lit(0.0)).alias("p_less"),
    )


def compare_with(pmf: DataFrame, other: DataFrame, keys: Sequence[str], value: str, prob: str = "prob") -> DataFrame:
    """P(A < B), P(A = B), P(A > B) per key for A from ``pmf`` and one independent B.

    B's CDF is looked up at each distinct A value with an as-of join, then joined to A
    on the value: no (a, b) pairs are formed.
    """
    keys = _keys(keys)
    b = other.select(F.col(value).alias("_v"), F.col(prob).alias("_pb"))
    b_cdf = b.withColumn("_le", F.sum("_pb").over(Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    vals = pmf.select(F.col(value).alias("_a")).distinct()
    at = asof_lookup(vals, b_cdf, [], "_a", "_v", ["_v", "_le"]).join(b_cdf.select("_v", "_pb"), "_v", "left")
    table = at.select(
        "_a",
        F.coalesce(F.when(F.col("_v") == F.col("_a"), F.col("_pb")), F.lit(0.0)).alias("_eq"),
        F.coalesce(F.col("_le"), F.lit(0.0)).alias("_le"),
    )
    total_b = b.agg(F.sum("_pb")).first()[0]
    if not total_b:
        return pmf.where(F.lit(False)).groupBy(*keys).agg(
            *[F.lit(0.0).alias(c) for c in ("p_less", "p_equal", "p_greater")]
        )
    joined = pmf.join(table, F.col(value) == F.col("_a"))
    return joined.groupBy(*keys).agg(
        F.sum(F.col(prob) * (F.lit(float(total_b)) - F.col("_le"))).alias("p_less"),
        F.sum(F.col(prob) * F.col("_eq")).alias("p_equal"),
        F.sum(F.col(prob) * (F.col("_le") - F.col("_eq"))).alias("p_greater"),
    )


def convolve(pmf: DataFrame, other: DataFrame, keys: Sequence[str], value: str, op: str = "add", prob: str = "prob") -> DataFrame:
    """Distribution of A + B (``add``) or A - B (``sub``) per key, B independent and keyless.

    Each A row meets every value of B's support, as the definition asks.
    """
    keys = _keys(keys)
    b = other.select(F.col(value).alias("_b"), F.col(prob).alias("_pb"))
    v = F.col(value) + F.col("_b") if op == "add" else F.col(value) - F.col("_b")
    return (
        pmf.join(b, how="inner", on=F.lit(True))
        .groupBy(*keys, v.alias("value"))
        .agg(F.sum(F.col(prob) * F.col("_pb")).alias("prob"))
    )


def joint(pmf: DataFrame, other: DataFrame, keys: Sequence[str], value: str, prob: str = "prob") -> DataFrame:
    """Independent joint distribution of A (per key) and a keyless B: rows ``(keys, a, b, prob)``."""
    keys = _keys(keys)
    b = other.select(F.col(value).alias("b"), F.col(prob).alias("_pb"))
    return pmf.join(b, how="inner", on=F.lit(True)).select(
        *keys, F.col(value).alias("a"), "b", (F.col(prob) * F.col("_pb")).alias("prob")
    )


def affine(pmf: DataFrame, keys: Sequence[str], value: str, scale: float = 1.0, shift: float = 0.0,
           prob: str = "prob") -> DataFrame:
    """Map each value to ``value * scale + shift``; values that coincide merge."""
    v = F.col(value).cast("double") * F.lit(float(scale)) + F.lit(float(shift))
    return pmf.groupBy(*_keys(keys), v.alias("value")).agg(F.sum(prob).alias("prob"))


def remap(pmf: DataFrame, keys: Sequence[str], new_value: Column, prob: str = "prob") -> DataFrame:
    """Replace each value by ``new_value``; values that coincide merge their probabilities."""
    return pmf.groupBy(*_keys(keys), new_value.alias("value")).agg(F.sum(prob).alias("prob"))


def highest_density_set(counts: DataFrame, keys: Sequence[str], value: str, mass: float, weight: str = "n") -> DataFrame:
    """Values by descending (weight, value), up to and including the one that reaches ``mass``."""
    keys = _keys(keys)
    order = Window.partitionBy(*keys).orderBy(F.desc(weight), F.desc(value))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(weight).over(Window.partitionBy(*keys))
    ranked = (
        counts.withColumn("rank", F.row_number().over(order))
        .withColumn("_before", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .withColumn("_total", total)
    )
    return ranked.where(F.col("_before").cast(_DEC) < _exact(mass) * F.col("_total").cast(_DEC)).drop(
        "_before", "_total"
    )


def bayes_update(observations: DataFrame, likelihood: DataFrame, prior: DataFrame, keys: Sequence[str],
                 outcome: str, count: str = "n") -> DataFrame:
    """Posterior over hypotheses per key from counted observations, in log space.

    ``observations``: ``(keys, outcome, n)``; ``likelihood``: ``(hypothesis, outcome, like)``;
    ``prior``: ``(hypothesis, prior)``. An observed outcome with zero (or no) likelihood
    rules its hypothesis out. Returns ``(keys, hypothesis, log_post, possible)`` where
    ``log_post = ln prior + sum n ln like`` (null when ruled out).
    """
    keys = _keys(keys)
    term = F.when(F.col("like") > 0, F.col(count) * F.log(F.col("like")))
    scored = (
        observations.join(prior, how="inner", on=F.lit(True))
        .join(likelihood, ["hypothesis", outcome], "left")
        .groupBy(*keys, "hypothesis")
        .agg(
            F.sum(term).alias("_ll"),
            F.bool_and(F.coalesce(F.col("like"), F.lit(0.0)) > 0).alias("possible"),
            F.first("prior").alias("_prior"),
        )
    )
    return scored.select(
        *keys,
        "hypothesis",
        F.when(F.col("possible") & (F.col("_prior") > 0), F.log("_prior") + F.col("_ll")).alias("log_post"),
        (F.col("possible") & (F.col("_prior") > 0)).alias("possible"),
    )


def normalize_log(df: DataFrame, keys: Sequence[str], log_col: str = "log_post") -> DataFrame:
    """Posterior and log evidence from unnormalised log weights (log-sum-exp per key)."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys)
    m = F.max(log_col).over(w)
    with_m = df.withColumn("_m", m).withColumn("_e", F.exp(F.col(log_col) - F.col("_m")))
    s = F.sum("_e").over(w)
    return (
        with_m.withColumn("posterior", F.coalesce(F.col("_e") / s, F.lit(0.0)))
        .withColumn("log_evidence", F.col("_m") + F.log(s))
        .drop("_m", "_e")
    )


def beta_grid(params: DataFrame, keys: Sequence[str], steps: int = 101) -> DataFrame:
    """Discretised Beta(alpha, beta) density on ``x = i / (steps - 1)``, normalised per key.

    Computed in log space so large counts do not overflow; 0^0 counts as 1.
    """
    keys = _keys(keys)
    grid = params.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    x = F.col("i").cast("double") / F.lit(float(steps - 1))
    grid = grid.withColumn("x", x)

    def log_pow(base: Column, expo: Column) -> Column:
        return F.when(expo == 0, F.lit(0.0)).when(base > 0, expo * F.log(base))

    ld = log_pow(F.col("x"), F.col("alpha") - 1) + log_pow(F.lit(1.0) - F.col("x"), F.col("beta") - 1)
    w = Window.partitionBy(*keys)
    dens = grid.withColumn("_ld", ld).withColumn("_d", F.coalesce(F.exp(F.col("_ld") - F.max("_ld").over(w)), F.lit(0.0)))
    return dens.withColumn("prob", F.col("_d") / F.sum("_d").over(w)).drop("_ld", "_d")


def gaussian_kde(sample: DataFrame, keys: Sequence[str], value: str, grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density per key on ``grid``; bandwidth = sample deviation * n^(-1/5).

    The sample is first reduced to distinct values with counts, so the work per key is
    (distinct values) x (grid points). Keys with n < 2 or zero deviation give no rows.
    """
    keys = _keys(keys)
    vals = sample.where(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(F.col(value).cast("double")).alias("_sd"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn(
        "_bw", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    distinct = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    pts = F.array(*[F.lit(float(g)) for g in grid])
    z = (F.col("x") - F.col(value)) / F.col("_bw")
    return (
        distinct.join(stats, keys)
        .withColumn("x", F.explode(pts))
        .groupBy(*keys, "x")
        .agg((F.sum(F.col("_c") * normal_pdf(z)) / (F.first("_n") * F.first("_bw"))).alias("density"))
    )


def gaussian_grid_pmf(sample: DataFrame, keys: Sequence[str], value: str, points: int = 201, width: float = 4.0) -> DataFrame:
    """Fit mean and sample deviation per key; emit a normalised grid of ``points`` over
    mean +/- ``width`` deviations. Keys with fewer than 2 values or zero deviation give none."""
    keys = _keys(keys)
    v = F.col(value).cast("double")
    fit = sample.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(v).alias("_mu"), F.stddev_samp(v).alias("_sd")
    )
    fit = fit.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    j = F.col("j").cast("double")
    grid = fit.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", F.col("_mu") - F.lit(width) * F.col("_sd") + j * F.lit(2 * width) * F.col("_sd") / F.lit(float(points - 1))
    )
    dens = normal_pdf((F.col("x") - F.col("_mu")) / F.col("_sd"))
    w = Window.partitionBy(*keys)
    return grid.withColumn("_d", dens).withColumn("prob", F.col("_d") / F.sum("_d").over(w)).select(*keys, "j", "x", "prob")


def beta_cdf_grid(params: DataFrame, keys: Sequence[str], steps: int = 101) -> DataFrame:
    """Beta(alpha, beta) on ``x = i / (steps - 1)``: ``cum_prob`` up to x, and ``prob``, summing to 1 per key.

    ``prob`` is the density at x as a share of the grid's. Where a parameter below 1 makes the density infinite
    at an end, it is the probability between the point before and x instead.
    """
    points = np.linspace(0, 1, steps)

    def cumulative(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(list(beta_cdf(a.to_numpy(), b.to_numpy(), points)), pa.list_(pa.float64()))

    curve = params.withColumn("_cum", F.arrow_udf(cumulative, T.ArrayType(T.DoubleType()))(F.col("alpha"), F.col("beta")))
    at = F.get("_cum", F.col("i"))
    step = F.when(F.col("i") == 0, F.lit(0.0)).otherwise(at - F.get("_cum", F.col("i") - 1))
    infinite = (F.col("alpha") < 1) | (F.col("beta") < 1)
    return beta_grid(curve, keys, steps).withColumn("cum_prob", at).withColumn("prob", F.when(infinite, step).otherwise(F.col("prob"))).drop("_cum")


def event_gaps(events: DataFrame, key: str, ts: str) -> DataFrame:
    """``(key, ts, gap_days)``: for each event but a key's first, the days since the one before. Events in the
    same second are one. Weeks are scanned apart, so a key with most events is no task of its own."""
    moments = events.select(key, ts).distinct()
    following = with_next(moments, [key], ts, [], F.floor(F.col(ts) / (7 * 86400))).where(F.col(f"next_{ts}").isNotNull())
    return following.select(key, F.col(f"next_{ts}").alias(ts), ((F.col(f"next_{ts}") - F.col(ts)) / 86400).alias("gap_days"))


def _shares_of_logs(keys: Sequence[str], log_weight: str) -> Column:
    """Weights given by their logarithms, as shares of their key's sum."""
    all_ = Window.partitionBy(*keys)
    weight = F.exp(F.col(log_weight) - F.max(log_weight).over(all_))
    return weight / F.sum(weight).over(all_)


def arrival_pmfs(events: DataFrame, key: str, ts: str, points: int = 200) -> DataFrame:
    """``(key, family, j, lam, x, prob)``: distributions of how events follow each other, fitted for each key.

    ``exponential`` and ``uniform`` describe the gaps in days, on ``points`` even steps up to the largest one;
    ``poisson`` the events a UTC day, up to the most on one day. Weights are normalised by their logarithms,
    so that very many events don't overflow. Keys without two different gaps give no rows.
    """
    gaps = event_gaps(events, key, ts).groupBy(key).agg(
        F.avg("gap_days").alias("mean"), F.min("gap_days").alias("low"), F.max("gap_days").alias("high")).where("low < high")
    daily = events.select(key, ts).distinct().groupBy(key, F.floor(F.col(ts) / 86400).alias("day")).agg(F.count("*").alias("n"))
    days = daily.groupBy(key).agg((F.sum("n") / (F.max("day") - F.min("day") + 1)).alias("rate"), F.max("n").alias("most"))
    step, j = F.col("j") / F.lit(float(points - 1)), F.col("j").cast("double")
    even = gaps.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    exponential = even.select(key, F.lit("exponential").alias("family"), "j", (1 / F.col("mean")).alias("lam"), (step * F.col("high")).alias("x"))
    exponential = exponential.withColumn("log", -F.col("lam") * F.col("x"))
    uniform = even.select(key, F.lit("uniform").alias("family"), "j", F.lit(None).cast("double").alias("lam"),
                          (F.col("low") + step * (F.col("high") - F.col("low"))).alias("x"), F.lit(0.0).alias("log"))
    poisson = days.join(gaps.select(key), key).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("most").cast("int"))))
    poisson = poisson.select(key, F.lit("poisson").alias("family"), "j", F.col("rate").alias("lam"), j.alias("x"),
                             (j * F.log("rate") - F.col("rate") - log_factorial(F.col("j"))).alias("log"))
    return exponential.unionByName(uniform).unionByName(poisson).withColumn("prob", _shares_of_logs([key, "family"], "log")).drop("log")
