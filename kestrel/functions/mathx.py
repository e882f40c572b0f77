"""Special functions as column expressions: log-gamma, normal density and CDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation, g = 7, nine coefficients (the widely published set).
_LANCZOS_G = 7.0
_LANCZOS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
SQRT_2PI = math.sqrt(2.0 * math.pi)


def lgamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 0.5 (relative error near 1e-15)."""
    z = x - F.lit(1.0)
    acc = F.lit(_LANCZOS[0])
    for i in range(1, len(_LANCZOS)):
        acc = acc + F.lit(_LANCZOS[i]) / (z + F.lit(float(i)))
    t = z + F.lit(_LANCZOS_G + 0.5)
    return F.lit(_HALF_LOG_2PI) + (z + F.lit(0.5)) * F.log(t) - t + F.log(acc)


def log_factorial(n: Column) -> Column:
    """ln(n!) for integer n >= 0."""
    return lgamma(n.cast("double") + F.lit(1.0))


def log_binomial_coef(n: Column, k: Column) -> Column:
    """ln C(n, k) for 0 <= k <= n."""
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(F.lit(-0.5) * z * z) / F.lit(SQRT_2PI)


# Hart's rational approximation of the normal tail over its density, as published by West (2009):
# coefficients of the numerator and the denominator from the highest power down.
_TAIL_ABOVE = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376)
_TAIL_BELOW = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831,
               793.826512519948, 440.413735824752)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF; null stays null. Off by less than 3e-16, and in the far tail, where values are tiny,
    by less than a hundred-millionth of the value."""
    def polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
        total = F.lit(coefficients[0])
        for c in coefficients[1:]:
            total = total * x + F.lit(c)
        return total

    size = F.least(F.abs(z), F.lit(40.0))  # there the tail is 0
    fraction = size + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = size + F.lit(k) / fraction
    ratio = F.when(size < 7.07106781186547, polynomial(_TAIL_ABOVE, size) / polynomial(_TAIL_BELOW, size)).otherwise(1 / (fraction * SQRT_2PI))
    tail = F.exp(-0.5 * size * size) * ratio
    return F.when(z > 0, 1 - tail).when(z <= 0, tail)


# Two-sided 95% quantile of the standard normal, as used for the score limits.
Z_95 = 1.959964
