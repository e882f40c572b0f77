import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import statements as S
from kestrel.plans import statements as P
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (P.table_lineage, P.TABLE_LINEAGE_SQL), (P.table_usage, P.TABLE_USAGE_SQL), (P.schema_change_impact, P.SCHEMA_CHANGE_IMPACT_SQL),
], ids=["lineage", "usage", "impact"])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert assert_matches(job(spark, data_dir), data_dir, sql) > 0


def _log(spark, texts):
    rows = [(f"2024-06-01 00:00:{i:02d}", "u", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "t string, loguser string, logdebug string").select(F.to_timestamp_ntz("t").alias("logtime"), "loguser", "logdebug")


# Statements made up for the tests.
@pytest.mark.parametrize("text,target,sources", [
    ("INSERT INTO A.b (x) SELECT x FROM c JOIN D.e ON 1=1 left join c y", "a.b", ["public.c", "d.e"]),
    ("/* insert into no select * from no */ insert\n into t select 1 -- from no\n from s", "public.t", ["public.s"]),
    ("insert into t select 'from no', 'it''s from no /* ', x from s /* from no */", "public.t", ["public.s"]),
    ("insert into t select '--' from a /* ' */ join b /* ' */", "public.t", ["public.a", "public.b"]),
    ("create table t as (select * from (select * from a.x) q, b y, c.z)", "public.t", ["a.x"]),
    ("create table t as select * from a x, b as y, c.z where 1=1", "public.t", ["public.a", "public.b", "c.z"]),
    ("insert into t with q as (select * from a), r (i) as (select * from q) select * from Q join r", "public.t", ["public.a"]),
    ("insert into t select * from generate_series(1, 2) join f.g (3)", "public.t", []),
    ("insert into t values (1)", "public.t", []),
    ("with q as (select * from a) select * from q", None, ["public.a"]),
    ("select * from t /* open", None, ["public.t"]),
    ("select * from " + "t " + "/*" + "x from no " * 40000 + "*/ join u", None, ["public.t", "public.u"]),
    ("select 'a" + "''" * 60000 + "' from t", None, ["public.t"]),
])
def test_tables_of_a_statement(spark, text, target, sources):
    (row,) = S.statement_tables(_log(spark, [text])).collect()
    assert row.target == target and row.reads and sorted(row.sources) == sorted(sources)


def test_statements_without_tables(spark):
    texts = [None, "", "create table t (x int)", "create function f() as $$ select * from a $$", "delete from t", "-- select 1", "vacuum t"]
    assert S.statement_tables(_log(spark, texts)).count() == 0
    altered = S.statement_tables(_log(spark, ["ALTER TABLE IF EXISTS ONLY x.Y add z int", "alter table only t drop z", "alter index i"])).collect()
    assert {r.altered for r in altered} == {"x.y", "public.t"} and not any(r.reads for r in altered)


def test_repeated_rows_count_once(spark):
    log = _log(spark, ["insert into t select * from s"])
    assert [r.n_statements for r in S.lineage(S.statement_tables(log.union(log))).collect()] == [1]


def test_impact_against_a_plain_search(spark):
    rng = random.Random(2)
    for size, edges in ((12, 20), (40, 45), (5, 0)):
        feeds = [(f"t{rng.randrange(size)}", f"t{rng.randrange(size)}") for _ in range(edges)]
        roots = {f"t{rng.randrange(size)}" for _ in range(3)}
        best = {r: (0, r) for r in roots}
        for step in range(size):
            for a, b in feeds:
                if a in best and best[a][0] == step and best.get(b, (step + 1, "~")) > (step + 1, best[a][1]):
                    best[b] = (step + 1, best[a][1])
        found = S.change_impact(spark.createDataFrame(feeds, "source string, target string"), spark.createDataFrame([(r,) for r in roots], "table_name string"))
        assert {(r.table_name, r.steps, r.altered_table) for r in found.collect()} == {(t, *b) for t, b in best.items()}


def test_alterations_before_the_start_have_no_impact(spark):
    statements = S.statement_tables(_log(spark, ["alter table t add x int"]))
    assert S.altered_tables(statements, dt.datetime(2024, 6, 1)).count() == 1
    assert S.altered_tables(statements, dt.datetime(2024, 6, 2)).count() == 0
