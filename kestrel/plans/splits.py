"""Splitting and profiling jobs over ratings and rater profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import splits as SP
from kestrel.sources.tables import fresh_path, read_table

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
PROFILED = ("gender", "occupation", "zip")


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the ratings ordered by time, user, item and rating, as stored."""
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    folds = SP.kfold(ratings, ["ts", "user_id", "item_id", "rating"], 5).select(
        F.col("fold").cast("int").alias("fold"), "role", *RATING_COLUMNS
    )
    path = fresh_path(spark, "folds")
    write_folds(folds, path)
    return spark.read.schema(folds.schema).parquet(path).select(*folds.columns)


def write_folds(folds: DataFrame, path: str) -> None:
    """Store the base and test part of every fold, each sorted by user and item."""
    (
        folds.repartitionByRange("fold", "role", "user_id", "item_id")
        .sortWithinPartitions("fold", "role", "user_id", "item_id")
        .write.mode("overwrite")
        .partitionBy("fold", "role")
        .parquet(path)
    )


def per_user_holdout(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10, max_test: int = 100000) -> DataFrame:
    """Each rater's ratings number start..stop (by time, item, rating) go to test, up to a global cap."""
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    return SP.per_key_holdout(ratings, "user_id", ["ts", "item_id", "rating"], start, stop, max_test).select(
        "role", *RATING_COLUMNS
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of two holdouts: the first 10% in (user, item, time, rating) order, and a
    seeded 20% sample."""
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    first = SP.first_fraction(ratings, ["user_id", "item_id", "ts", "rating"], 0.1).withColumn("mode", F.lit("first_fraction"))
    seeded = SP.seeded_split(ratings, 42, 0.2).withColumn("mode", F.lit("seeded"))
    both = first.select("mode", "role").unionByName(seeded.select("mode", "role"))
    return both.groupBy("mode", "role").agg(F.count(F.lit(1)).alias("rows"))


def random_holdout(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ten random labelled documents for testing, all others for training."""
    return SP.random_holdout(read_table(spark, data_dir, "labels").select("doc_id"), n, seed)


def profile_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct and null counts of gender, occupation and zip of the rater profiles."""
    return SP.profile_columns(read_table(spark, data_dir, "viewers"), PROFILED)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width rater-age bins with normalised density, last bin closed."""
    return SP.equal_width_histogram(read_table(spark, data_dir, "viewers"), "age", 20)


def run_profile_job(spark: SparkSession, profile_path: str, out_dir: str) -> DataFrame:
    """Profile a pipe-separated rater file: return the column profile and store the
    20-bin age histogram under ``out_dir``."""
    from kestrel.sources.files import read_delimited
    from kestrel.sources.schemas import VIEWERS

    viewers = read_delimited(spark, profile_path, VIEWERS, sep="|")
    SP.equal_width_histogram(viewers, "age", 20).write.mode("overwrite").parquet(f"{out_dir}/age_histogram")
    return SP.profile_columns(viewers, PROFILED)


KFOLD_SPLIT_SQL = """WITH p AS (SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, rating) - 1 AS pos,
                  count(*) OVER () AS n FROM ratings),
f AS (SELECT *, CAST(floor(5 * pos / n) + 1 AS INTEGER) AS own FROM p)
SELECT CAST(fold AS INTEGER) AS fold, CASE WHEN fold = own THEN 'test' ELSE 'base' END AS role, user_id, item_id, rating, ts
FROM f, (SELECT unnest([1, 2, 3, 4, 5]) AS fold) t"""

PER_USER_HOLDOUT_SQL = """WITH num AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating) AS k FROM ratings),
c AS (SELECT *, row_number() OVER (ORDER BY user_id, k) AS cpos FROM num WHERE k BETWEEN 1 AND 10)
SELECT CASE WHEN c.cpos <= 100000 THEN 'test' ELSE 'base' END AS role, n.user_id, n.item_id, n.rating, n.ts
FROM num n LEFT JOIN c ON n.user_id = c.user_id AND n.k = c.k"""

PROFILE_VIEWERS_SQL = """SELECT 'gender' AS column_name, count(*) AS n_rows, count(DISTINCT gender) AS n_distinct,
  count(*) FILTER (WHERE gender IS NULL) AS n_null FROM viewers
UNION ALL SELECT 'occupation', count(*), count(DISTINCT occupation), count(*) FILTER (WHERE occupation IS NULL) FROM viewers
UNION ALL SELECT 'zip', count(*), count(DISTINCT zip), count(*) FILTER (WHERE zip IS NULL) FROM viewers"""

AGE_HISTOGRAM_SQL = """WITH a AS (SELECT CAST(age AS DOUBLE) AS v FROM viewers WHERE age IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS total,
        CASE WHEN max(v) = min(v) THEN 1.0 ELSE (max(v) - min(v)) / 20 END AS width FROM a),
c AS (SELECT least(CAST(floor((v - lo) / width) AS INTEGER) + 1, 20) AS bin, count(*) AS n FROM a, s GROUP BY 1),
g AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT g.bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (total * width) AS density
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin"""
