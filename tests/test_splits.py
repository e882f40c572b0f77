import pytest
from pyspark.sql import functions as F
from kestrel.plans import splits
from tests.oracle import assert_matches

CASES = [
    (splits.kfold_split, splits.KFOLD_SPLIT_SQL),
    (splits.per_user_holdout, splits.PER_USER_HOLDOUT_SQL),
    (splits.profile_viewers, splits.PROFILE_VIEWERS_SQL),
    (splits.age_histogram, splits.AGE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_holdout_counts(spark, data_dir):
    n = spark.read.parquet(f"{data_dir}/ratings.parquet").count()
    got = {(r.mode, r.role): r.rows for r in splits.holdout_split(spark, data_dir).collect()}
    assert got[("first_fraction", "test")] == int(0.1 * n)
    assert got[("first_fraction", "test")] + got[("first_fraction", "train")] == n
    assert got[("seeded", "test")] + got.get(("seeded", "train"), 0) == n
    assert abs(got[("seeded", "test")] - 0.2 * n) <= 0.01 * n + 3 * (0.16 * n) ** 0.5


def test_global_position_is_a_permutation(spark):
    from kestrel.operators.scan import with_global_position

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = [r.pos for r in with_global_position(df, ["v"], "pos", partitions=7).orderBy("v").collect()]
    assert got == list(range(1000))
