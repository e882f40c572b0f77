"""Decision-tree jobs predicting rater gender from categorical profile features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import categorical as C
from kestrel.sources.tables import read_table

# Categorical features, in tie-breaking order.
FEATURES = ("occupation", "age_band", "zip_head")


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters with gender, age and zip: occupation, age band (floor(age / 10)) and zip head."""
    v = read_table(spark, data_dir, "viewers").where(
        F.col("gender").isNotNull() & F.col("age").isNotNull() & F.col("zip").isNotNull()
    )
    return v.select(
        "occupation",
        F.floor(F.col("age") / 10).cast("long").cast("string").alias("age_band"),
        F.substring("zip", 1, 1).alias("zip_head"),
        "gender",
    )


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-2 entropy of rater gender."""
    e = C.entropy(profile_rows(spark, data_dir), "gender")
    return e.select(F.col("n").cast("long").alias("n"), F.coalesce(F.col("entropy") + F.lit(0.0), F.lit(0.0)).alias("entropy"))


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain about gender of occupation, age band and zip head; the first best is marked."""
    g = C.gains(profile_rows(spark, data_dir), FEATURES, "gender")
    first_best = F.row_number().over(Window.orderBy(F.desc("gain"), F.asc("fi"))) == 1
    return g.select("feature", "gain", first_best.alias("best"))


def id3_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiway decision tree for gender; one row per node."""
    return C.id3(profile_rows(spark, data_dir), FEATURES, "gender")


_ROWS = """r AS (SELECT occupation, CAST(floor(age / 10) AS BIGINT)::VARCHAR AS age_band, substring(zip, 1, 1) AS zip_head, gender
          FROM viewers WHERE gender IS NOT NULL AND age IS NOT NULL AND zip IS NOT NULL)"""

ENTROPY_SQL = f"""WITH {_ROWS}, c AS (SELECT gender, count(*) AS k FROM r GROUP BY gender)
SELECT sum(k) AS n, coalesce(-sum(k / (SELECT count(*) FROM r) * log2(k / (SELECT count(*) FROM r))), 0) + 0.0 AS entropy FROM c"""

INFORMATION_GAIN_SQL = f"""WITH {_ROWS},
fv AS (SELECT 0 AS fi, 'occupation' AS feature, occupation AS value, gender FROM r
       UNION ALL SELECT 1, 'age_band', age_band, gender FROM r
       UNION ALL SELECT 2, 'zip_head', zip_head, gender FROM r),
n AS (SELECT count(*) AS n FROM r),
h AS (SELECT -sum(k / n * log2(k / n)) AS h FROM (SELECT count(*) AS k FROM r GROUP BY gender), n),
cv AS (SELECT fi, feature, value, gender, count(*) AS k FROM fv GROUP BY ALL),
hv AS (SELECT fi, feature, value, sum(k) AS nv, -sum(k / nvt * log2(k / nvt)) AS hv
       FROM (SELECT *, sum(k) OVER (PARTITION BY fi, value) AS nvt FROM cv) GROUP BY fi, feature, value),
g AS (SELECT fi, feature, (SELECT h FROM h) - sum(nv / (SELECT n FROM n) * hv) AS gain FROM hv GROUP BY fi, feature)
SELECT feature, gain, fi = (SELECT arg_max(fi, (gain, -fi)) FROM g) AS best FROM g"""
