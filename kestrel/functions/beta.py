"""Cumulative probabilities of Beta distributions."""

from __future__ import annotations

import math

import numpy as np


def _remainder(z: np.ndarray) -> np.ndarray:
    """What Stirling's formula leaves of ln gamma(z)."""
    large = np.maximum(z, 15.0)
    series = 1 / (12 * large) - 1 / (360 * large**3) + 1 / (1260 * large**5) - 1 / (1680 * large**7)
    small = [math.lgamma(v) - ((v - 0.5) * math.log(v) - v + 0.5 * math.log(2 * math.pi)) for v in np.minimum(z, 15.0)]
    return np.where(z < 15, small, series)


def beta_cdf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Cumulative probability at ``x[j]`` of each distribution Beta(a[i], b[i]), as a matrix.

    The regularised incomplete beta function by its continued fraction, on the side of the mean where that
    converges fast. The factor before it is written as a distance from the mean, so that parameters in the
    millions don't cancel its digits.
    """
    a, b, x = np.asarray(a, float)[:, None], np.asarray(b, float)[:, None], np.asarray(x, float)[None, :]
    n = a + b
    apart = _remainder(n[:, 0]) - _remainder(a[:, 0]) - _remainder(b[:, 0])
    inside = np.clip(x, 1e-300, 1 - 1e-16)
    power = a * np.log(inside * n / a) + b * np.log((1 - inside) * n / b) + 0.5 * np.log(a * b / (2 * math.pi * n)) + apart[:, None]
    flip = x > (a + 1) / (n + 2)
    p, q, y = np.where(flip, b, a), np.where(flip, a, b), np.where(flip, 1 - x, x)
    tail = np.zeros(flip.shape)
    todo = (power > -60) & (x > 0) & (x < 1)  # beyond that the tail is below 1e-26
    tail[todo] = np.exp(power[todo]) * _fraction(p[todo], q[todo], y[todo]) / p[todo]
    return np.clip(np.where(x <= 0, 0.0, np.where(x >= 1, 1.0, np.where(flip, 1 - tail, tail))), 0, 1)


def _fraction(p: np.ndarray, q: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, evaluated from the front (Lentz's method)."""
    tiny = 1e-300
    c, d = np.ones(len(p)), 1 - (p + q) * y / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    value, m = d.copy(), 0
    while True:
        m += 1
        for term in (m * (q - m) * y / ((p + 2 * m - 1) * (p + 2 * m)), -(p + m) * (p + q + m) * y / ((p + 2 * m) * (p + 2 * m + 1))):
            d, c = 1 + term * d, 1 + term / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            step = c * d
            value = value * step
        if np.abs(step - 1).max(initial=0) < 1e-15 or m > 1_000_000:
            return value
