"""Runs of neighbouring observations: spells in which something lasts, and ranges in which something lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import with_next, with_running_sums


def numbered_runs(rows: DataFrame, keys: Sequence[str], order: str, ends: Column, bucket: Column, out: str = "run") -> DataFrame:
    """Number each key's runs in ``order``. ``ends`` says whether a row is the last of its run; it may use
    ``next_<order>``, the key's next value, null after the last.

    Rows have different ``order`` within a key. ``bucket`` never falls in that order (the day of a time, for
    instance); a key with most of the rows is then scanned by many tasks, one bucket each.
    """
    last = with_next(rows, keys, order, [], bucket).withColumn("_last", F.coalesce(ends, F.lit(True)).cast("long"))
    counted = with_running_sums(last, keys, order, ["_last"], bucket, prefix="_sum")
    return counted.withColumn(out, F.col("_sum_last") - F.col("_last")).drop("_last", "_sum_last", f"next_{order}")


def busy_episodes(readings: DataFrame, idle_below: float = 50, most_apart: int = 60) -> DataFrame:
    """``(hostname, start_time, end_time, n_readings, peak_busy)`` of each period in which a host was busy.

    A host has one reading a time, the busiest. Readings with less than ``idle_below`` percent idle belong
    together as long as each is at most ``most_apart`` seconds after the one before; quieter readings in
    between don't end an episode.
    """
    busy = readings.groupBy("hostname", "ctime").agg(F.min("cpu_idle").alias("idle")).where(F.col("idle") < idle_below)
    apart = F.timestamp_diff("MICROSECOND", F.col("ctime"), F.col("next_ctime"))
    runs = numbered_runs(busy, ["hostname"], "ctime", apart > most_apart * 1_000_000, F.to_date("ctime"))
    return runs.groupBy("hostname", "run").agg(
        F.min("ctime").alias("start_time"), F.max("ctime").alias("end_time"), F.count("*").alias("n_readings"),
        (100 - F.min("idle")).alias("peak_busy")).drop("run")


def missing_ranges(rows: DataFrame, key: str, date: str) -> DataFrame:
    """``(key, from_date, to_date, n_days)``: the runs of days on which a key has no row although others do,
    between its own first and last day. Days on which no key has a row don't count."""
    days = rows.select(date).distinct()
    numbered = days.select(F.col(date).alias("_day"), F.row_number().over(Window.orderBy(date)).alias("_at"))  # a row for each calendar day
    own = rows.select(key, date).distinct().join(numbered, F.col(date) == F.col("_day")).select(key, "_at")
    gaps = with_next(own, [key], "_at", [], F.floor(F.col("_at") / 250)).where(F.col("next__at") > F.col("_at") + 1)
    first, last = (numbered.select(F.col("_day").alias(name), F.col("_at").alias(f"_{name}")) for name in ("from_date", "to_date"))
    return (gaps.join(first, F.col("_from_date") == F.col("_at") + 1).join(last, F.col("_to_date") == F.col("next__at") - 1)
            .select(key, "from_date", "to_date", (F.col("next__at") - F.col("_at") - 1).cast("long").alias("n_days")))
