"""Warehouse operations: change audits, reconciliation, readiness, constraint and type checks,
and host load summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.tables import spread
from kestrel.functions import wall_clock

# Statement that defines a function: optional leading comment from /** to the next **/, CREATE [OR REPLACE]
# FUNCTION, then a name of word characters and dots followed by "(".
FUNCTION_DDL = r"(?is)^\s*(?>/\*\*.*?\*\*/\s*)?create\s+(?:or\s+replace\s+)?function\s+([\w.]+)\s*\("
# Partition child tables are named <parent>_1_prt_<suffix>.
PARTITION_CHILD = r"^.+_1_prt_.+$"


def table_changes(
    events: DataFrame, start: dt.datetime, schemas: Sequence[str], actions: Sequence[str] = ("CREATE", "ALTER")
) -> DataFrame:
    """CREATE/ALTER events on tables after ``start`` in allowed schemas, partition children
    excluded; one row per (schema, table, day) with the last event and the event count."""
    kept = events.where(
        (F.col("statime") > wall_clock(start))
        & (F.col("classname") == "pg_class")
        & (F.col("subtype") == "TABLE")
        & F.col("actionname").isin(list(actions))
        & F.col("schemaname").isin(list(schemas))
        & ~F.col("objname").rlike(PARTITION_CHILD)
    )
    last = F.max(F.struct("statime", "actionname", "usename")).alias("_last")
    return (
        kept.groupBy("schemaname", "objname", F.to_date("statime").alias("change_date"))
        .agg(last, F.count(F.lit(1)).alias("n_events"))
        .select(
            "schemaname", "objname", "change_date",
            F.col("_last.statime").alias("last_time"),
            F.col("_last.actionname").alias("last_action"),
            F.col("_last.usename").alias("last_user"),
            "n_events",
        )
    )


def function_changes(log: DataFrame, start: dt.datetime, schemas: Sequence[str], default_schema: str = "public") -> DataFrame:
    """Function definitions in a statement log from ``start`` on, split into schema and name;
    one row per (schema, function, day) with the last time and user."""
    name = F.regexp_extract(F.col("logdebug"), FUNCTION_DDL, 1)
    parts = F.split(F.col("_name"), r"\.", -1)
    recent = log.where((F.col("logtime") >= wall_clock(start)) & F.col("logdebug").isNotNull())
    found = (
        spread(recent.select("logtime", "loguser", "logdebug"))
        .select("logtime", "loguser", name.alias("_name"))
        .where(F.col("_name") != "")
        .where(F.size(parts) <= 2)
        .select(
            "logtime", "loguser",
            F.lower(F.when(F.size(parts) == 2, parts[0]).otherwise(F.lit(default_schema))).alias("schema"),
            F.lower(F.when(F.size(parts) == 2, parts[1]).otherwise(parts[0])).alias("function"),
        )
        .where(F.col("schema").isin(list(schemas)))
    )
    return (
        found.groupBy("schema", "function", F.to_date("logtime").alias("change_date"))
        .agg(F.max(F.struct("logtime", "loguser")).alias("_last"))
        .select("schema", "function", "change_date", F.col("_last.logtime").alias("last_time"),
                F.col("_last.loguser").alias("last_user"))
    )


def reconcile_pairs(records: DataFrame, master: DataFrame, key: str = "code", parent: str = "parent_code") -> DataFrame:
    """Flag each record whose (key, parent) pair exists in ``master`` (nulls compare equal)."""
    pairs = master.select(F.col(key).alias("_k"), F.col(parent).alias("_p")).distinct().withColumn("_hit", F.lit(True))
    cond = (F.col(key) == F.col("_k")) & F.col(parent).eqNullSafe(F.col("_p"))
    return records.join(pairs, cond, "left").withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_k", "_p", "_hit")


def _day_range(col: Column, dtype: T.DataType, first: dt.date, last: dt.date) -> Column:
    """Filter on a date or timestamp column for days first..last, kept pushable to the scan."""
    if isinstance(dtype, T.DateType):
        return col.between(F.lit(first), F.lit(last))
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    lo = F.lit(dt.datetime.combine(first, dt.time()).isoformat(sep=" ")).cast(dtype.simpleString())
    hi = F.lit(end.isoformat(sep=" ")).cast(dtype.simpleString())
    return (col >= lo) & (col < hi)


def partition_readiness(
    spark: SparkSession,
    members: dict[str, Sequence[tuple[DataFrame, str, str]]],
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Per dataset and business date: do all member tables have rows on that date?

    ``members`` maps a dataset id to ``(table DataFrame, table name, date column)`` triples;
    a dataset with no members is never ready.
    """
    present = None
    for set_id, tables in members.items():
        for df, name, col in tables:
            dtype = df.schema[col].dataType
            days = (
                df.where(_day_range(F.col(col), dtype, first, last))
                .select(F.to_date(F.col(col)).alias("biz_date"))
                .distinct()
                .select(F.lit(set_id).alias("set_id"), F.lit(name).alias("table_name"), "biz_date")
            )
            present = days if present is None else present.unionByName(days)
    sizes = spark.createDataFrame([(k, len(v)) for k, v in members.items()], "set_id string, n_members int")
    grid = sizes.withColumn("biz_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    if present is None:
        counts = grid.select("set_id", "biz_date").withColumn("n_present", F.lit(0))
    else:
        counts = present.groupBy("set_id", "biz_date").agg(F.count_distinct("table_name").cast("int").alias("n_present"))
    return (
        grid.join(counts, ["set_id", "biz_date"], "left")
        .select("set_id", "biz_date", "n_members", F.coalesce("n_present", F.lit(0)).cast("int").alias("n_present"))
        .withColumn("ready", (F.col("n_members") > 0) & (F.col("n_present") == F.col("n_members")))
    )


def count_violations(table: DataFrame, kind: str, cols: Sequence[str], parent: DataFrame | None = None,
                     parent_cols: Sequence[str] | None = None) -> DataFrame:
    """Number of rows violating one constraint, as a one-row DataFrame ``(violations)``.

    kinds: ``not_null`` (a null in any column), ``pk`` (key value on more than one row, or a
    null key part), ``unique`` (non-null value on more than one row), ``fk`` (non-null
    value without a parent row).
    """
    cols = list(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    if kind == "not_null":
        return table.agg(F.count_if(any_null).alias("violations"))
    if kind in ("pk", "unique"):
        groups = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
        if kind == "pk":
            bad = F.col("_null") | (F.col("_n") > 1)
        else:
            bad = ~F.col("_null") & (F.col("_n") > 1)
        return groups.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("violations"))
    if kind == "fk":
        parent_cols = list(parent_cols or cols)
        keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
        orphans = table.where(~any_null).join(keys, cols, "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("violations"))
    raise ValueError(f"unknown constraint kind {kind}")


def _does_not_fit(column: str, target: str) -> Column:
    t = target.strip().lower()
    v = F.col(column)
    if t.startswith("varchar("):
        return F.octet_length(v) > int(t[len("varchar("):-1])
    return v.isNotNull() & v.try_cast(t).isNull()


def key_and_null_violations(table: DataFrame, key: Sequence[str], not_null: Sequence[Sequence[str]]) -> dict:
    """One grouped pass over ``table`` for its primary key and not-null constraints.

    Returns ``{"pk": n, ("not_null", cols): n, ...}``: key violations are rows whose key value
    occurs on more than one row or has a null part; not-null violations are rows with a null.
    """
    key = list(key)
    key_null = F.lit(False)
    for c in key:
        key_null = key_null | F.col(c).isNull()

    def any_null(cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return cond

    groups = table.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.max(key_null).alias("_null"),
        *[F.count_if(any_null(cols)).alias(f"_z{i}") for i, cols in enumerate(not_null)],
    )
    row = groups.agg(
        F.coalesce(F.sum(F.when(F.col("_null") | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("pk"),
        *[F.coalesce(F.sum(f"_z{i}"), F.lit(0)).alias(f"nn{i}") for i in range(len(not_null))],
    ).first()
    out = {"pk": int(row["pk"])}
    for i, cols in enumerate(not_null):
        out[("not_null", tuple(cols))] = int(row[f"nn{i}"])
    return out


def migrate_table(df: DataFrame, rules: dict[str, str], target: str, quarantine: str, key: Sequence[str] = ()) -> dict:
    """Load a table into narrower column types, setting aside the rows that don't fit.

    ``rules`` maps columns to target types. Rows whose values all fit (nulls do) go to ``target``, with
    decimals rounded to their scale and the type of each text column in its comment; nothing is cut. The
    others go to ``quarantine`` as they are, with the first column that didn't fit. Both are replaced by a
    rerun. Returns the counts of a report; key violations are counted over the loaded rows, null without a key.
    """
    misfit = F.coalesce(*[F.when(_does_not_fit(c, t), F.lit(c)) for c, t in rules.items()], F.lit(None).cast("string"))
    judged = df.withColumn("_misfit", misfit)

    def narrowed(column: str) -> Column:
        kind = rules.get(column, "")
        value = F.col(column).cast(kind) if kind.startswith("decimal") else F.col(column)
        return value.alias(column, metadata={"comment": kind}) if kind else value

    judged.where("_misfit IS NULL").select(*[narrowed(c) for c in df.columns]).write.mode("overwrite").parquet(target)
    judged.where("_misfit IS NOT NULL").withColumnRenamed("_misfit", "rejected_column").write.mode("overwrite").parquet(quarantine)
    loaded = df.sparkSession.read.parquet(target)
    return {"n_source": df.count(), "n_loaded": loaded.count(), "n_rejected": df.sparkSession.read.parquet(quarantine).count(),
            "n_key_violations": key_and_null_violations(loaded, key, [])["pk"] if key else None}


def type_fits(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One pass over ``df`` for several ``(column, target)`` rules:
    ``(column_name, target, n_values, n_not_fit)`` per rule."""
    aggs = []
    for i, (column, target) in enumerate(rules):
        aggs += [F.count(F.col(column)).alias(f"_v{i}"), F.count_if(_does_not_fit(column, target)).alias(f"_b{i}")]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target"), F.col(f"_v{i}").alias("n_values"),
                 F.col(f"_b{i}").alias("n_not_fit"))
        for i, (c, t) in enumerate(rules)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def type_fit(df: DataFrame, column: str, target: str) -> DataFrame:
    """Count non-null values of ``column`` and those that do not fit ``target``.

    ``varchar(n)`` limits are UTF-8 bytes; ``decimal(p,s)`` must hold the value rounded to s places.
    """
    return type_fits(df, [(column, target)]).select("n_values", "n_not_fit")


def host_load(readings: DataFrame, coordinator: str = "cdw", time_col: str = "ctime") -> DataFrame:
    """Per snapshot: coordinator CPU, mean worker CPU, worker count and a worker-to-CPU map.

    Each (host, snapshot) contributes one reading: its largest non-null ``cpu_user``.
    """
    per_host = readings.groupBy("hostname", time_col).agg(F.max("cpu_user").alias("cpu"))
    worker = F.col("hostname") != F.lit(coordinator)
    return per_host.groupBy(time_col).agg(
        F.max(F.when(~worker, F.col("cpu"))).alias("coord_cpu"),
        F.avg(F.when(worker, F.col("cpu"))).alias("worker_avg_cpu"),
        F.count_if(worker).alias("n_workers"),
        F.map_from_entries(
            F.coalesce(F.collect_list(F.when(worker, F.struct("hostname", "cpu"))), F.array())
        ).alias("worker_cpu"),
    )

