"""Structured Streaming jobs.

- ``nav_ingest`` / ``compound_nav``: keyed state (``applyInPandasWithState``) holding
  each code's mark (and last NAV); accepted rows go to a Parquet file sink, whose commit
  log makes each micro-batch land exactly once across restarts.
- ``mail_ingest``: ``foreachBatch`` normalising each batch and appending messages not
  yet in the mailbox; each batch writes its own folder, so a replayed batch overwrites
  itself instead of adding rows.
- ``trailing_metrics``: event-time windows with a 15-minute watermark, appended to the
  sink once each, when they are finished; ``finish_windows`` ends the input.
- ``cluster_load``: event-time ticks emitted in update mode into a versioned sink (one
  folder per batch); the table view keeps the latest version of every tick.

Every job takes the source folder, a sink folder and a checkpoint folder; rerunning with
the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.operators import extract as X
from kestrel.operators import warehouse as W
from kestrel.functions import wall_clock
from kestrel.sources import schemas
from kestrel.sources.tables import read_store

ACCEPTED_SCHEMA = "code string, rpt_date date, value double, fetched_at timestamp_ntz"
COMPOUNDED_SCHEMA = "code string, rpt_date date, income double, nav double"
WINDOW_SCHEMA = ("hostname string, window_start timestamp_ntz, window_end timestamp_ntz, n long, avg_cpu double, peak_cpu double, "
                 "first_ctime timestamp_ntz, last_ctime timestamp_ntz")
MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType()), T.StructField("batch", T.LongType())])
END_OF_INPUT = dt.datetime(2999, 1, 1)


def _accept(pdf: pd.DataFrame, mark) -> tuple[pd.DataFrame, object]:
    """Rows of one code accepted against ``mark`` in fetched_at order: a row is accepted
    when its value is present and its date is later than every date accepted at an
    earlier fetch time. Per accepted date the larger value wins. Returns rows and new mark."""
    pdf = pdf[pdf["value"].notna()].sort_values(["fetched_at", "rpt_date", "value"])
    kept = []
    for _, grp in pdf.groupby("fetched_at", sort=True):
        ok = grp if mark is None else grp[grp["rpt_date"] > mark]
        if len(ok):
            kept.append(ok)
            top = ok["rpt_date"].max()
            mark = top if mark is None or top > mark else mark
    if not kept:
        return pdf.iloc[0:0], mark
    acc = pd.concat(kept)
    acc = acc.sort_values(["rpt_date", "value"]).groupby("rpt_date", as_index=False).last()
    return acc, mark


def _concat(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(pdfs)
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def _ingest_state(key, pdfs, state: GroupState):
    (code,) = key
    mark = pd.Timestamp(state.get[0]).date() if state.exists and state.get[0] is not None else None
    pdf = _concat(pdfs)
    acc, mark = _accept(pdf, mark)
    if mark is not None:
        state.update((pd.Timestamp(mark).to_pydatetime(),))
    if len(acc):
        out = acc[["rpt_date", "value", "fetched_at"]].copy()
        out.insert(0, "code", code)
        yield out


def _compound_state(key, pdfs, state: GroupState):
    (code,) = key
    mark, nav = (None, 1.0)
    if state.exists:
        m, nav = state.get
        mark = pd.Timestamp(m).date() if m is not None else None
    pdf = _concat(pdfs)
    acc, mark = _accept(pdf, mark)
    if len(acc):
        acc = acc.sort_values("rpt_date")
        navs = []
        for v in acc["value"]:
            nav = nav * (1.0 + v / 10000.0)
            navs.append(nav)
        out = pd.DataFrame({"code": code, "rpt_date": acc["rpt_date"].values, "income": acc["value"].values, "nav": navs})
        yield out
    if mark is not None:
        state.update((pd.Timestamp(mark).to_pydatetime(), float(nav)))


def file_stream(spark: SparkSession, schema, source: str, files: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source`` matching ``files``, oldest first; a
    micro-batch takes all that wait, or ``files_per_batch`` of them."""
    stream = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def _start_file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def nav_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
               files: str = "*.parquet") -> StreamingQuery:
    """Streaming ingest of scraped value points (files arriving in fetch order)."""
    pts = file_stream(spark, schemas.NAV_POINTS, source, files)
    out = pts.groupBy("code").applyInPandasWithState(
        _ingest_state, ACCEPTED_SCHEMA, "mark timestamp", "append", GroupStateTimeout.NoTimeout
    )
    return _start_file_sink(out, sink, checkpoint, available_now)


def compound_nav(spark: SparkSession, source: str, revenue_codes: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True, files: str = "*.parquet") -> StreamingQuery:
    """Streaming NAV compounding of income products, carrying each code's mark and last NAV."""
    pts = file_stream(spark, schemas.NAV_POINTS, source, files).join(revenue_codes.select("code"), "code")
    out = pts.groupBy("code").applyInPandasWithState(
        _compound_state, COMPOUNDED_SCHEMA, "mark timestamp, nav double", "append", GroupStateTimeout.NoTimeout
    )
    return _start_file_sink(out, sink, checkpoint, available_now)


def saved_mark(spark: SparkSession, marks: str, initial_mark: dt.datetime) -> dt.datetime:
    """The latest receive time that a mailbox load has stored, or ``initial_mark`` before the first."""
    last = read_store(spark, marks, MARK_SCHEMA).agg(F.max("mark")).first()[0]
    return last or initial_mark


def mail_ingest(spark: SparkSession, source: str, mailbox: str, marks: str, checkpoint: str,
                initial_mark: dt.datetime, available_now: bool = True, files: str = "*.parquet") -> StreamingQuery:
    """Streaming mailbox load: each batch is normalised; messages received after
    ``initial_mark`` and not yet in the mailbox are appended. The highest receive time
    loaded so far is saved with each batch under ``marks`` and never falls back."""
    fields = file_stream(spark, schemas.MAIL_FIELDS, source, files)

    def load(batch: DataFrame, batch_id: int) -> None:
        messages = X.normalize_messages(batch)
        stored = read_store(spark, mailbox, T.StructType([*messages.schema, T.StructField("batch", T.LongType())]))
        known = stored.where(F.col("batch") != batch_id).select("msg_id")  # a repeated batch replaces itself
        new = messages.where(F.col("receive_time") > wall_clock(initial_mark)).join(known, "msg_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{mailbox}/batch={batch_id}")
        before = wall_clock(saved_mark(spark, marks, initial_mark))
        written = spark.read.schema(messages.schema).parquet(f"{mailbox}/batch={batch_id}")
        written.agg(F.greatest(F.max("receive_time"), before).alias("mark")).write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")

    w = fields.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def lateness_delay(minutes: int) -> str:
    """Watermark delay that keeps readings at most ``minutes`` behind the latest event time
    seen: Spark treats ``event_time <= watermark`` as late and tracks milliseconds, so the
    delay is one millisecond longer than the allowed lateness."""
    return f"{minutes * 60 * 1000 + 1} milliseconds"


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_et", F.col("ctime").cast("timestamp"))


def _versioned_sink(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def latest_versions(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current table of a versioned sink: for every key the row of the latest batch."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def finish_windows(spark: SparkSession, endings: str) -> None:
    """End the input of ``trailing_metrics``: its next run finishes all windows, and later readings are late."""
    last = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.HOST_METRICS.fields])
    last.withColumn("ctime", wall_clock(END_OF_INPUT)).write.mode("append").parquet(endings)


def trailing_metrics(spark: SparkSession, source: str, endings: str, sink: str, checkpoint: str, lateness_minutes: int = 15,
                     length: str = "300 seconds", slide: str = "5 seconds", available_now: bool = True,
                     files: str = "*.parquet") -> StreamingQuery:
    """Per host CPU over trailing windows (300 s every 5 s) with bounds and peak; exact
    repeated readings count once; readings later than the watermark are dropped.

    A window is appended to the sink once, when no reading can change it any more. As the last ones wait for
    later readings, the input is ended with ``finish_windows`` and another run; ``endings`` is its folder.
    """
    spark.createDataFrame([], schemas.HOST_METRICS).write.mode("append").parquet(endings)  # a stream's folder must exist
    readings = file_stream(spark, schemas.HOST_METRICS, source, files).unionByName(file_stream(spark, schemas.HOST_METRICS, endings))
    timed = _event_time(readings).withWatermark("_et", lateness_delay(lateness_minutes)).where(F.col("_et") < wall_clock(END_OF_INPUT).cast("timestamp"))
    dedup = timed.dropDuplicates([*schemas.HOST_METRICS.fieldNames(), "_et"])
    agg = dedup.groupBy("hostname", F.window("_et", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("cpu_user").alias("avg_cpu"), F.max("cpu_user").alias("peak_cpu"),
        F.min("ctime").alias("first_ctime"), F.max("ctime").alias("last_ctime"),
    )
    out = agg.select(
        "hostname", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n", "avg_cpu", "peak_cpu", "first_ctime", "last_ctime",
    )
    return _start_file_sink(out, sink, checkpoint, available_now)


def cluster_load(spark: SparkSession, source: str, roles: DataFrame, sink: str, checkpoint: str,
                 lateness_minutes: int = 15, tick: str = "5 seconds", available_now: bool = True,
                 files: str = "*.parquet") -> StreamingQuery:
    """Per tick and host the largest CPU reading, joined to static host roles; the load
    summary per tick is built from the sink by ``cluster_load_view``."""
    src = _event_time(file_stream(spark, schemas.HOST_METRICS, source, files))
    joined = src.withWatermark("_et", lateness_delay(lateness_minutes)).join(roles, "hostname", "left")
    agg = joined.groupBy(F.window("_et", tick).alias("w"), "hostname").agg(
        F.max("cpu_user").alias("cpu"), F.max(F.coalesce(F.col("role"), F.lit("worker"))).alias("role")
    )
    out = agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "hostname", "role", "cpu")
    w = out.writeStream.outputMode("update").foreachBatch(_versioned_sink(sink)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")).start()


def cluster_load_view(spark: SparkSession, sink: str, coordinator: str = "cdw") -> DataFrame:
    """Load summary per tick from the per-host readings in the sink."""
    per_host = latest_versions(spark, sink, ["window_start", "hostname"])
    summary = W.host_load(per_host.withColumnRenamed("cpu", "cpu_user"), coordinator, time_col="window_start")
    return summary.select("window_start", "coord_cpu", "worker_avg_cpu", "n_workers", "worker_cpu")


def host_roles(hosts: DataFrame, coordinator: str = "cdw") -> DataFrame:
    """Static role table: the coordinator host and workers."""
    return hosts.select("hostname").distinct().withColumn(
        "role", F.when(F.col("hostname") == coordinator, F.lit("coordinator")).otherwise(F.lit("worker"))
    )
