import os
import time

import pyarrow.parquet as pq
import pytest

from kestrel.operators import series as S
from kestrel.plans import streams as St
from kestrel.streaming import jobs
from tests.oracle import assert_matches

CASES = [
    (St.stream_nav_ingest, St.STREAM_NAV_INGEST_SQL),
    (St.stream_compound_nav, St.STREAM_COMPOUND_NAV_SQL),
    (St.stream_mail_ingest, St.STREAM_MAIL_INGEST_SQL),
    (St.stream_trailing_metrics, St.STREAM_TRAILING_METRICS_SQL),
    (St.stream_cluster_load, St.STREAM_CLUSTER_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_batch_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def _as_folders(spark, data_dir, scratch, *names):
    """A copy of the tables ``names``, each stored as a folder of several files."""
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_streams_read_tables_of_several_files(spark, data_root, scratch, job, sql):
    data_dir = f"{data_root}/sf0.001"
    assert assert_matches(job(spark, _as_folders(spark, data_dir, scratch, "host_metrics", "nav_points", "products", "mail_fields")), data_dir, sql) > 0


def _chunks(table_path, folder, sort_by, n, start=0, stop=None):
    """Write the table as ``n`` files in ``sort_by`` order (files start..stop-1), oldest first."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by([(c, "ascending") for c in sort_by])
    size = -(-t.num_rows // n)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, n if stop is None else stop):
        pq.write_table(t.slice(i * size, size), os.path.join(folder, f"chunk_{i:03d}.parquet"))
        time.sleep(1.1)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_nav_streams_survive_restart_and_replay(spark, data_dir, scratch):
    src = f"{scratch}/src"
    table = f"{data_dir}/nav_points.parquet"
    revenue = S.product_types(spark.read.parquet(f"{data_dir}/products.parquet")).where("value_type = 'revenue'")
    _chunks(table, src, ["fetched_at"], 4, 0, 2)
    _run(jobs.nav_ingest(spark, src, f"{scratch}/store", f"{scratch}/ck"))
    _run(jobs.compound_nav(spark, src, revenue, f"{scratch}/nav", f"{scratch}/ck2"))
    _chunks(table, src, ["fetched_at"], 4, 2, 4)
    for _ in range(2):  # a restart picks up the new files; a second restart finds nothing new
        _run(jobs.nav_ingest(spark, src, f"{scratch}/store", f"{scratch}/ck"))
        _run(jobs.compound_nav(spark, src, revenue, f"{scratch}/nav", f"{scratch}/ck2"))
    store = spark.read.schema(jobs.ACCEPTED_SCHEMA).parquet(f"{scratch}/store")
    assert_matches(store, data_dir, St.STREAM_NAV_INGEST_SQL)
    nav = spark.read.schema(jobs.COMPOUNDED_SCHEMA).parquet(f"{scratch}/nav")
    assert_matches(nav, data_dir, St.STREAM_COMPOUND_NAV_SQL)


def test_metric_streams_over_several_batches(spark, data_dir, scratch):
    src = f"{scratch}/hm"
    table = f"{data_dir}/host_metrics.parquet"
    # readings arrive in time order, with the stored late arrivals (at most minutes late)
    order = None if data_dir.endswith("sf0.001") else ["ctime"]
    _chunks(table, src, order, 3, 0, 2)
    roles = jobs.host_roles(spark.read.parquet(table))
    _run(jobs.trailing_metrics(spark, src, f"{scratch}/end", f"{scratch}/tm", f"{scratch}/c1"))
    _run(jobs.cluster_load(spark, src, roles, f"{scratch}/cl", f"{scratch}/c2"))
    _chunks(table, src, order, 3, 2, 3)
    _run(jobs.trailing_metrics(spark, src, f"{scratch}/end", f"{scratch}/tm", f"{scratch}/c1"))
    _run(jobs.cluster_load(spark, src, roles, f"{scratch}/cl", f"{scratch}/c2"))
    open_ = spark.read.parquet(f"{scratch}/tm").count()
    jobs.finish_windows(spark, f"{scratch}/end")
    for _ in range(2):  # the sink holds each window once, however often the job runs again
        _run(jobs.trailing_metrics(spark, src, f"{scratch}/end", f"{scratch}/tm", f"{scratch}/c1"))
    assert open_ < assert_matches(spark.read.parquet(f"{scratch}/tm"), data_dir, St.STREAM_TRAILING_METRICS_SQL)
    assert_matches(jobs.cluster_load_view(spark, f"{scratch}/cl"), data_dir, St.STREAM_CLUSTER_LOAD_SQL)


def test_far_late_reading_is_dropped(spark, scratch):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa

    from kestrel.sources import schemas

    # made-up readings: three batches an hour apart, then one reading two hours late and one ten minutes late
    base = dt.datetime(2024, 6, 3)
    batches = [
        [("h1", base + dt.timedelta(hours=1), 10.0)],
        [("h1", base + dt.timedelta(hours=2), 20.0)],
        [("h1", base + dt.timedelta(hours=3), 30.0)],
        [("h1", base + dt.timedelta(minutes=30), 99.0), ("h1", base + dt.timedelta(hours=2, minutes=50), 40.0)],
    ]
    src = f"{scratch}/late"
    os.makedirs(src)
    arrow_schema = pa.schema([(f.name, {"string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "bigint": pa.int64(),
                                        "double": pa.float64()}[f.dataType.simpleString()]) for f in schemas.HOST_METRICS.fields])
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame([{"hostname": h, "ctime": t, "mem_total": 1, "mem_used": 1, "mem_actual_used": 1,
                             "mem_actual_free": 1, "cpu_sys": 1.0, "cpu_user": c, "cpu_idle": 1.0} for h, t, c in rows])
        pq.write_table(pa.Table.from_pandas(pdf, schema=arrow_schema, preserve_index=False), f"{src}/b{i}.parquet")
        _run(jobs.trailing_metrics(spark, src, f"{scratch}/end", f"{scratch}/tm", f"{scratch}/ck"))
    jobs.finish_windows(spark, f"{scratch}/end")
    _run(jobs.trailing_metrics(spark, src, f"{scratch}/end", f"{scratch}/tm", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/tm")
    peaks = {r.peak_cpu for r in got.collect()}
    assert 99.0 not in peaks and 40.0 in peaks


def test_mail_stream_in_batches(spark, data_dir, scratch):
    src = f"{scratch}/mail"
    table = f"{data_dir}/mail_fields.parquet"
    # every row of one message lands in the same file: three files by message id
    t = pq.read_table(table)
    ids = sorted(set(t.column("msg_id").to_pylist()))
    os.makedirs(src)
    for i in range(3):
        part = set(ids[i::3])
        mask = [m in part for m in t.column("msg_id").to_pylist()]
        pq.write_table(t.filter(mask), f"{src}/chunk_{i}.parquet")
        time.sleep(1.1)
    for _ in range(2):
        _run(jobs.mail_ingest(spark, src, f"{scratch}/box", f"{scratch}/marks", f"{scratch}/ck", St.MAIL_INITIAL_MARK))
    box = spark.read.parquet(f"{scratch}/box").drop("batch")
    assert_matches(box, data_dir, St.STREAM_MAIL_INGEST_SQL)
    latest = max(r.receive_time for r in box.collect())
    assert jobs.saved_mark(spark, f"{scratch}/marks", St.MAIL_INITIAL_MARK) == latest
    marks = [r.mark for r in spark.read.parquet(f"{scratch}/marks").orderBy("batch").collect()]
    assert marks == sorted(marks)
