import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from kestrel.operators import recommend as R
from kestrel.plans import recommend as P
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (P.similar_movies, P.SIMILAR_MOVIES_SQL), (P.recommend_movies, P.RECOMMEND_MOVIES_SQL), (P.audience_charts, P.AUDIENCE_CHARTS_SQL),
], ids=["similar", "recommend", "charts"])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert assert_matches(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("users,items", [(2048, 1024), (7, 5), (1000, 3), (4, 1000)])
def test_shared_likes_whatever_the_tiles(spark, users, items):
    rng = random.Random(1)
    liked = {(u, rng.randrange(40)) for u in range(60) for _ in range(6)} | {(99, i) for i in range(40)}  # one rater likes all
    expected, by_user = Counter(), defaultdict(list)
    for u, i in liked:
        by_user[u].append(i)
    for own in by_user.values():
        expected.update((a, b) for a in own for b in own if a != b)
    found = R.shared_likes(spark.createDataFrame(list(liked), "user_id long, item_id long"), users, items).collect()
    assert {(r.item_id, r.other_item): r.n_both for r in found} == expected and len(found) == len(expected)
    assert R.shared_likes(spark.createDataFrame([(1, 1), (2, 2)], "user_id long, item_id long"), users, items).count() == 0


def test_predictions_for_unknown_users_and_items(spark):
    base = spark.createDataFrame([(0, 0, 5), (0, 1, 4), (1, 0, 2), (1, 1, 1)] * 20, "user int, item int, rating int")
    test = spark.createDataFrame([(0, 0), (1, 1), (7, 0), (0, 7), (7, 7)], "user int, item int")
    got = {(r.user, r.item): r.prediction for r in R.predict_ratings(base, test).collect()}
    assert got[0, 0] > 4 and got[1, 1] < 2 and got[7, 7] == 3 and got[7, 0] > 3 and got[0, 7] > 3
    assert {r.prediction for r in R.predict_ratings(base.limit(0), test).collect()} == {3.0}


def test_every_rating_is_predicted_once(spark, data_root):
    rows = P.rating_prediction_cv(spark, f"{data_root}/sf0.01").collect()
    n = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet").count()
    assert [r.fold for r in sorted(rows)] == [1, 2, 3, 4, 5] and sum(r.n_test for r in rows) == n
    for r in rows:
        assert r.n_base + r.n_test == n and 0 < r.rmse < r.baseline_rmse < sqrt(16)


@pytest.mark.parametrize("per_tile", [1_000_000, 150])
def test_similar_items_whatever_the_tiles(spark, per_tile):
    rng = random.Random(2)
    liked = {(u, int(90 * rng.random() ** 2)) for u in range(80) for _ in range(8)} | {(99, i) for i in range(90)}  # one rater likes all
    fans = defaultdict(set)
    for u, i in liked:
        fans[i].add(u)
    expected = {}
    for a in fans:
        near = sorted((-round(len(fans[a] & fans[b]) / sqrt(len(fans[a]) * len(fans[b])), 12), b) for b in fans if b != a)[:4]
        expected |= {(a, rank): b for rank, (_, b) in enumerate(near, 1)}
    found = R.similar_items(spark.createDataFrame(list(liked), "user_id long, item_id long"), 4, per_tile)
    assert "Broadcast" not in found._jdf.queryExecution().toString()  # the pairs of items outgrow any one machine
    assert {(r.item_id, r["rank"]): r.other_item for r in found.collect()} == expected
