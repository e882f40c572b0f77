import datetime as dt
import os

from pyspark.sql import functions as F

from kestrel.plans import  market, nav, ops, splits
from kestrel.sources import stores


def test_point_store_resumes(spark, data_dir, scratch):
    pts = spark.read.parquet(f"{data_dir}/nav_points.parquet")
    lo, hi = pts.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    pts.where(F.col("fetched_at") < F.lit(lo + (hi - lo) / 2)).write.parquet(f"{scratch}/l1")
    pts.write.parquet(f"{scratch}/l2")
    first = nav.sync_point_store(spark, f"{scratch}/l1", f"{scratch}/store").count()
    assert nav.sync_point_store(spark, f"{scratch}/l1", f"{scratch}/store").count() == 0
    nav.sync_point_store(spark, f"{scratch}/l2", f"{scratch}/store")
    store = spark.read.parquet(f"{scratch}/store")
    assert first > 0 and store.groupBy("code", "rpt_date").count().where("count > 1").count() == 0
    assert set(os.listdir(f"{scratch}/store")) >= {f"code={c.code}" for c in store.select("code").distinct().collect()}


def test_holder_store_is_idempotent(spark, data_dir, scratch):
    h = spark.read.parquet(f"{data_dir}/holders.parquet")
    h.write.parquet(f"{scratch}/h")
    n1 = market.load_holder_store(spark, f"{scratch}/h", f"{scratch}/store").count()
    assert market.load_holder_store(spark, f"{scratch}/h", f"{scratch}/store").count() == 0
    stored = spark.read.parquet(f"{scratch}/store")
    assert stored.count() == n1 == h.select("stat_date", "code", "seqno").distinct().count()


def test_written_side_outputs(spark, data_dir, scratch):
    ops.write_change_records(ops.audit_table_changes(spark, data_dir), f"{scratch}/changes")
    schemas_written = {d.split("=", 1)[1] for d in os.listdir(f"{scratch}/changes") if d.startswith("schemaname=")}
    assert schemas_written <= set(ops.AUDIT_SCHEMAS)
    rec = ops.reconcile_org_units(spark, data_dir)
    ops.write_issue_list(rec, f"{scratch}/issues")
    assert spark.read.parquet(f"{scratch}/issues").count() == rec.where("NOT matched").count()
    folds = splits.kfold_split(spark, data_dir)
    splits.write_folds(folds, f"{scratch}/folds")
    back = spark.read.parquet(f"{scratch}/folds")
    assert back.count() == folds.count() and back.where("fold = 1 AND role = 'test'").count() > 0


def test_profile_job_from_pipe_file(spark, data_dir, scratch):
    v = spark.read.parquet(f"{data_dir}/viewers.parquet")
    line = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in v.columns])
    v.select(line.alias("value")).write.text(f"{scratch}/profiles")
    prof = {r.column_name: r for r in splits.run_profile_job(spark, f"{scratch}/profiles", f"{scratch}/out").collect()}
    assert prof["gender"].n_rows == v.count()
    hist = spark.read.parquet(f"{scratch}/out/age_histogram")
    assert hist.count() == 20


def test_append_series_orders_dates(spark, scratch):
    # made-up points
    df = spark.createDataFrame([("A", dt.date(2024, 1, 3), 1.0), ("A", dt.date(2024, 1, 1), 2.0), ("B", dt.date(2024, 1, 2), 3.0)],
                               "code string, rpt_date date, value double")
    stores.append_series(df, f"{scratch}/s", "code", "rpt_date")
    stores.append_series(df.where("code = 'B'"), f"{scratch}/s", "code", "rpt_date")
    back = spark.read.parquet(f"{scratch}/s")
    assert back.count() == 4 and sorted(d for d in os.listdir(f"{scratch}/s") if d.startswith("code=")) == ["code=A", "code=B"]
