"""Recommendation jobs over movie ratings: similar movies, what to watch next, and how well ratings are predicted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import recommend as R
from kestrel.operators.splits import kfold
from kestrel.plans.splits import RATING_COLUMNS, write_folds
from kestrel.sources.tables import fresh_path, read_table

LIKED = 4


def _likes(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating") >= LIKED).select("user_id", "item_id").distinct()


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every liked movie, the ten movies most often liked by the same raters."""
    return R.similar_items(_likes(read_table(spark, data_dir, "ratings")))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rater, up to ten movies they haven't rated, by likeness to those they like. The table of
    similar movies is stored on the way, so that other jobs can serve from it."""
    ratings, path = read_table(spark, data_dir, "ratings"), fresh_path(spark, "similar")
    likes = _likes(ratings)
    R.similar_items(likes).write.parquet(path)
    return R.recommend(likes, ratings, spark.read.parquet(path))


def rating_prediction_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Error of predicted ratings in each of five folds in time order, against predicting the mean. Folds and
    predictions are stored, so every figure can be traced to its rows."""
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    split, scored = fresh_path(spark, "folds"), fresh_path(spark, "predictions")
    schema = "fold int, role string, user_id long, item_id long, rating int, ts long, user int, item int"
    users, items = R.numbered_ids(ratings, "user_id", "user"), R.numbered_ids(ratings, "item_id", "item")
    numbered = ratings.join(users, "user_id").join(items, "item_id")  # stored with the folds, which are read many times
    write_folds(kfold(numbered, ["ts", "user_id", "item_id", "rating"], folds), split)
    rows = spark.read.schema(schema).parquet(split)
    for fold in range(1, folds + 1):
        base, test = (rows.where((F.col("fold") == fold) & (F.col("role") == role)) for role in ("base", "test"))
        R.predict_ratings(base.select("user", "item", "rating"), test).select(*RATING_COLUMNS, "prediction").write.parquet(f"{scored}/fold={fold}")
    sizes = spark.read.schema(schema).parquet(split).where("role = 'base'").groupBy("fold").agg(F.count("*").alias("n_base"), F.avg("rating").alias("mean"))
    tests = spark.read.schema("fold int, user_id long, item_id long, rating int, ts long, prediction double").parquet(scored)

    def error(guess: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2)))

    return (tests.join(F.broadcast(sizes), "fold", "left").groupBy("fold").agg(
        F.coalesce(F.first("n_base"), F.lit(0)).alias("n_base"), F.count("*").alias("n_test"), error("mean").alias("baseline_rmse"), error("prediction").alias("rmse")))


def audience_charts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every occupation, the ten movies its raters are most likely to like. The chance is the mean of a Beta
    posterior from a uniform prior, so that a few good votes don't beat many; a rater's latest rating counts."""
    viewers = read_table(spark, data_dir, "viewers").select("user_id", "occupation")
    latest = read_table(spark, data_dir, "ratings").groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    votes = latest.join(viewers, "user_id").groupBy("occupation", "item_id").agg(
        F.count("*").alias("n_raters"), F.count_if(F.col("rating") >= LIKED).alias("n_liked"))
    scored = votes.withColumn("score", (F.col("n_liked") + 1) / (F.col("n_raters") + 2))
    best = Window.partitionBy("occupation").orderBy(F.desc(F.round("score", 12)), F.desc("n_raters"), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("occupation", "rank", "item_id", "n_raters", "n_liked", "score")


SIMILAR_MOVIES_SQL = """WITH l AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4),
f AS (SELECT item_id, count(*) AS n FROM l GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_item, count(*) AS n_both FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, n_both / sqrt(f.n::DOUBLE * g.n) AS similarity FROM p JOIN f USING (item_id) JOIN f g ON g.item_id = other_item)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 12) DESC, other_item) AS INTEGER) AS rank,
  other_item, n_both, similarity FROM s QUALIFY rank <= 10"""

RECOMMEND_MOVIES_SQL = f"""WITH m AS ({SIMILAR_MOVIES_SQL}),
k AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4),
c AS (SELECT user_id, other_item AS item_id, sum(similarity) AS score FROM k JOIN m USING (item_id) GROUP BY ALL),
n AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = c.user_id AND r.item_id = c.item_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM n QUALIFY rank <= 10"""

AUDIENCE_CHARTS_SQL = """WITH r AS (SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings GROUP BY ALL),
v AS (SELECT occupation, item_id, count(*) AS n_raters, count(*) FILTER (rating >= 4) AS n_liked FROM r JOIN viewers USING (user_id) GROUP BY ALL)
SELECT occupation, CAST(row_number() OVER (PARTITION BY occupation ORDER BY round((n_liked + 1) / (n_raters + 2), 12) DESC, n_raters DESC, item_id) AS INTEGER) AS rank,
  item_id, n_raters, n_liked, (n_liked + 1) / (n_raters + 2) AS score FROM v QUALIFY rank <= 10"""
