import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ops
from tests.oracle import assert_matches

CASES = [
    (ops.audit_table_changes, ops.AUDIT_TABLE_CHANGES_SQL),
    (ops.audit_function_changes, ops.AUDIT_FUNCTION_CHANGES_SQL),
    (ops.reconcile_org_units, ops.RECONCILE_ORG_UNITS_SQL),
    (ops.partition_readiness, ops.PARTITION_READINESS_SQL),
    (ops.check_constraints, ops.CHECK_CONSTRAINTS_SQL),
    (ops.migrate_types, ops.MIGRATE_TYPES_SQL),
    (ops.migrate_tables, ops.MIGRATE_TABLES_SQL),
    (ops.host_load_summary, ops.HOST_LOAD_SUMMARY_SQL),
    (ops.host_overload_episodes, ops.HOST_OVERLOAD_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_function_pattern_forms(spark):
    rows = [
        ("2024-06-02 10:00:00", "a", "  /** note **/  CREATE OR REPLACE FUNCTION Ods.Load_X (p int)"),
        ("2024-06-02 11:00:00", "b", "create function f1(p int)"),
        ("2024-06-02 12:00:00", "c", "CREATE  FUNCTION a.b.c(p int)"),
        ("2024-06-02 13:00:00", "d", "-- note\nCREATE FUNCTION public.g(p int)"),
        ("2024-06-02 14:00:00", "e", "select public.g(1)"),
        ("2024-06-02 15:00:00", "f", None),
        ("2024-06-02 16:00:00", "h", "/** a **/ select 1; /** b **/ create function public.hidden()"),
        ("2024-05-02 15:00:00", "g", "create function public.old()"),
    ]
    df = spark.createDataFrame(rows, "t string, loguser string, logdebug string").select(
        F.to_timestamp_ntz("t").alias("logtime"), "loguser", "logdebug"
    )
    from kestrel.operators.warehouse import function_changes
    import datetime as dt

    got = {(r.schema, r.function) for r in function_changes(df, dt.datetime(2024, 6, 1), ["public", "ods"]).collect()}
    assert got == {("ods", "load_x"), ("public", "f1")}


def test_score_continuous_against_python(spark, data_dir):
    rows = ops.score_continuous(spark, data_dir).collect()
    by_host = {}
    for r in rows:
        by_host.setdefault(r.hostname, []).append(r)
    for host, rs in by_host.items():
        xs = [r.cpu_user for r in rs]
        n = len(xs)
        if n < 2:
            assert all(r.pdf is None and not r.outlier for r in rs)
            continue
        mu = sum(xs) / n
        sd = math.sqrt(sum((x - mu) ** 2 for x in xs) / (n - 1))
        if sd == 0:
            continue
        for r in rs:
            z = (r.cpu_user - mu) / sd
            assert math.isclose(r.cdf, 0.5 * (1 + math.erf(z / math.sqrt(2))), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r.pdf, math.exp(-z * z / 2) / math.sqrt(2 * math.pi) / sd, rel_tol=1e-9)
            assert r.outlier == (abs(z) > 1.959964 + 1e-12 and (r.cpu_user < r.lower or r.cpu_user > r.upper))


def test_migrated_rows_are_whole_or_set_aside(spark, scratch):
    from kestrel.operators.warehouse import migrate_table

    rows = [(1, "éé", 1.23456), (1, "ééé", 1.0), (2, None, None), (None, "ab", 1e13), (3, "", 0.00005), (3, "abcde", 2.0)]
    table = spark.createDataFrame(rows, "id long, name string, amount double")
    for _ in range(2):  # a rerun replaces both tables
        counts = migrate_table(table, {"name": "varchar(5)", "amount": "decimal(16,4)"}, f"{scratch}/new", f"{scratch}/bad", ["id"])
        assert counts == {"n_source": 6, "n_loaded": 4, "n_rejected": 2, "n_key_violations": 2}
    loaded = spark.read.parquet(f"{scratch}/new")
    assert sorted((r.id, r.name, r.amount and str(r.amount)) for r in loaded.where("name IS NOT NULL").collect()) == [
        (1, "éé", "1.2346"), (3, "", "0.0001"), (3, "abcde", "2.0000")]
    assert dict(loaded.dtypes)["amount"] == "decimal(16,4)"
    assert {(r.id, r.rejected_column) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {(1, "name"), (None, "amount")}


def test_normal_cdf(spark):
    from kestrel.functions.mathx import normal_cdf

    points = [x / 8 for x in range(-320, 321)] + [None, -1e9, 1e9]
    for r in spark.createDataFrame([(p,) for p in points], "z double").select("z", normal_cdf(F.col("z")).alias("p")).collect():
        if r.z is None:
            assert r.p is None
        else:
            true = 0.5 * math.erfc(-r.z / math.sqrt(2))
            assert abs(r.p - true) <= 2.5e-16 and math.isclose(r.p, true, rel_tol=1e-8, abs_tol=1e-300)
