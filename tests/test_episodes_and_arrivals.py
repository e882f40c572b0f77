import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from kestrel.functions.beta import beta_cdf
from kestrel.operators import distributions as D
from kestrel.operators.episodes import busy_episodes, missing_ranges
from kestrel.plans import market, ratings
from tests.oracle import assert_matches


def test_episodes_across_days_and_pauses(spark):
    start, rng = dt.datetime(2024, 5, 1, 23, 58), random.Random(1)
    rows, expected = [], defaultdict(list)
    for host, n in (("a", 900), ("b", 30)):
        at = start
        for _ in range(n):
            at += dt.timedelta(seconds=rng.choice([5, 5, 30, 60, 61, 4000]))
            idle = rng.choice([10.0, 49.9, 50.0, 90.0])
            rows.append((host, at, idle))
            if idle < 50:
                runs = expected[host]
                if runs and (at - runs[-1][-1][0]).total_seconds() <= 60:
                    runs[-1].append((at, idle))
                else:
                    runs.append([(at, idle)])
    rows += rows[:50] + [(h, t, 95.0) for h, t, _ in rows[:50]]  # repeats, and a quieter reading at the same time
    got = busy_episodes(spark.createDataFrame(rows, "hostname string, ctime timestamp_ntz, cpu_idle double")).collect()
    assert sorted(tuple(r) for r in got) == sorted((h, e[0][0], e[-1][0], len(e), 100 - min(i for _, i in e)) for h, es in expected.items() for e in es)


def test_missing_bars(spark, data_dir):
    assert_matches(market.missing_bars(spark, data_dir), data_dir, market.MISSING_BARS_SQL)


def test_filled_ranges_are_missing_no_more(spark):
    rng = random.Random(2)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(900) if i % 7 < 5]
    rows = [(c, d) for c in "abc" for d in days if rng.random() < 0.7] + [("z", d) for d in days]
    table = spark.createDataFrame(rows, "code string, day date")
    gaps = missing_ranges(table, "code", "day").collect()
    filled = [(g.code, d) for g in gaps for d in days if g.from_date <= d <= g.to_date]
    assert gaps and len(filled) == sum(g.n_days for g in gaps) and not set(filled) & set(rows)
    assert missing_ranges(table.union(spark.createDataFrame(filled, table.schema)), "code", "day").count() == 0


def _integral(a, b, x):
    """The Beta distribution function by summing its density, in the angle that removes infinite ends."""
    t = (np.arange(400_000) + 0.5) / 400_000 * math.pi / 2
    log = (2 * a - 1) * np.log(np.sin(t)) + (2 * b - 1) * np.log(np.cos(t))
    density = np.exp(log - log.max())
    return density[np.sin(t) ** 2 <= x].sum() / density.sum()


@pytest.mark.parametrize("a,b", [(0.5, 0.5), (0.5, 40.5), (3.5, 1.5), (200.5, 100.5), (90_000.5, 30_000.5), (4_000_000.5, 1_000_000.5)])
def test_beta_cdf_against_integration(a, b):
    mean, sd = a / (a + b), math.sqrt(a * b / (a + b + 1)) / (a + b)
    points = np.clip([0, mean - 2 * sd, mean, mean + sd, 0.3, 1], 0, 1)
    got = beta_cdf([a, b], [b, a], points)
    assert got[0, 0] == 0 and got[0, -1] == 1
    assert np.allclose(got[0], [_integral(a, b, x) for x in points], atol=2e-3)
    assert np.allclose(got[0] + beta_cdf([b], [a], 1 - points)[0], 1, atol=1e-9)


def test_beta_cdf_of_simple_shapes():
    x = np.linspace(0, 1, 11)
    assert np.allclose(beta_cdf([1, 3, 1, 0.5], [1, 1, 2, 0.5], x), [x, x**3, 1 - (1 - x) ** 2, 2 / math.pi * np.arcsin(np.sqrt(x))], atol=1e-13)


def test_beta_posteriors_of_items(spark, data_dir):
    rows = defaultdict(list)
    for r in ratings.beta_cdf(spark, data_dir).orderBy("item_id", "i").collect():
        rows[r.item_id].append(r)
    for own in rows.values():
        cum = [r.cum_prob for r in own]
        assert len(own) == 101 and cum == sorted(cum) and (cum[0], cum[-1]) == (0, 1)
        assert math.isclose(sum(r.prob for r in own), 1, rel_tol=1e-9)


def test_rating_gaps(spark, data_dir):
    assert_matches(ratings.score_rating_gaps(spark, data_dir), data_dir, ratings.SCORE_RATING_GAPS_SQL)


def test_arrivals_against_plain_sums(spark):
    rng = random.Random(3)
    times = {1: sorted({rng.randrange(40 * 86400) for _ in range(3000)}), 2: [0, 86400, 3 * 86400], 3: [0, 100, 200], 4: [7]}
    events = spark.createDataFrame([(k, t) for k, ts in times.items() for t in [*ts, ts[0]]], "k long, ts long")
    found = defaultdict(list)
    for r in D.arrival_pmfs(events, "k", "ts").orderBy("j").collect():
        found[r.k, r.family].append(r)
    assert set(found) == {(k, f) for k in (1, 2) for f in ("exponential", "uniform", "poisson")}
    for k in (1, 2):
        gaps = np.diff(times[k]) / 86400
        days = np.bincount(np.array(times[k]) // 86400)
        x = np.arange(200) / 199
        rate = len(times[k]) / len(days)
        logs = {"exponential": (x * gaps.max(), -x * gaps.max() / gaps.mean()), "uniform": (gaps.min() + x * np.ptp(gaps), x * 0),
                "poisson": (np.arange(days.max() + 1.0), np.array([j * math.log(rate) - math.lgamma(j + 1) for j in range(days.max() + 1)]))}
        for family, (points, log) in logs.items():
            weight = np.exp(log - log.max())
            got = found[k, family]
            assert np.allclose([r.x for r in got], points) and np.allclose([r.prob for r in got], weight / weight.sum(), rtol=1e-6)
