"""Warehouse operation jobs over the catalog log, statement log, host metrics and the
organisation, rating and market tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.mathx import Z_95, normal_cdf, normal_pdf
from kestrel.operators import warehouse as W
from kestrel.operators.episodes import busy_episodes
from kestrel.sources.tables import fresh_path, read_table

AUDIT_START = dt.datetime(2024, 6, 1)
AUDIT_SCHEMAS = ("public", "ods", "dwd", "mart", "risk")
COORDINATOR = "cdw"
READINESS_FIRST = dt.date(2024, 6, 1)
READINESS_LAST = dt.date(2024, 6, 30)
# Dataset manifest: dataset id -> member (table, date column) pairs; "idle" has no members.
READINESS_MANIFEST = {
    "market": (("bars", "tran_date"), ("holders", "stat_date"), ("nav_points", "rpt_date")),
    "ops": (("host_metrics", "ctime"), ("table_events", "statime"), ("query_log", "logtime")),
    "idle": (),
}
# Declared constraints: (table, kind, columns, parent table, parent columns).
CONSTRAINTS = (
    ("viewers", "pk", ("user_id",), None, None),
    ("ratings", "not_null", ("rating",), None, None),
    ("ratings", "fk", ("user_id",), "viewers", ("user_id",)),
    ("bars", "pk", ("tran_date", "code"), None, None),
    ("bars", "not_null", ("volume",), None, None),
    ("holders", "pk", ("stat_date", "code", "seqno"), None, None),
    ("holders", "not_null", ("percent",), None, None),
    ("org_units", "pk", ("id",), None, None),
    ("org_units", "unique", ("code",), None, None),
)
# Narrowing rules of the migration: (table, column, target type).
TYPE_RULES = (
    ("holders", "holder", "varchar(48)"),
    ("query_log", "logdebug", "varchar(4000)"),
    ("org_units", "name", "varchar(24)"),
    ("mail_fields", "value", "varchar(2000)"),
    ("holders", "shares", "decimal(16,4)"),
)
MIGRATED_KEYS = {"holders": ("stat_date", "code", "seqno"), "org_units": ("id",)}


def audit_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables created or altered since 2024-06-01 in the audited schemas, per table and day, as stored."""
    changes = W.table_changes(read_table(spark, data_dir, "table_events"), AUDIT_START, AUDIT_SCHEMAS)
    path = fresh_path(spark, "changes")
    write_change_records(changes, path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def write_change_records(changes: DataFrame, path: str) -> None:
    """Store change records in one folder per schema."""
    changes.repartitionByRange("schemaname", *[c for c in changes.columns if c != "schemaname"]).write.mode("overwrite").partitionBy("schemaname").parquet(path)


def audit_function_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Function definitions in the statement log since 2024-06-01, per function and day."""
    return W.function_changes(read_table(spark, data_dir, "query_log"), AUDIT_START, AUDIT_SCHEMAS)


def reconcile_org_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation record flagged by whether its (code, parent code) is in the master; the
    list of those that are not is stored beside."""
    units = read_table(spark, data_dir, "org_units").select("id", "name", "code", "parent_code")
    checked = W.reconcile_pairs(units, read_table(spark, data_dir, "org_master"))
    write_issue_list(checked, fresh_path(spark, "issues"))
    return checked


def write_issue_list(reconciled: DataFrame, path: str) -> None:
    """Store the (id, name) list of records that do not match the master."""
    reconciled.where(~F.col("matched")).select("id", "name").write.mode("overwrite").parquet(path)


def partition_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readiness of each dataset for every business day of June 2024."""
    members = {
        set_id: [(read_table(spark, data_dir, t), t, c) for t, c in tables]
        for set_id, tables in READINESS_MANIFEST.items()
    }
    return W.partition_readiness(spark, members, READINESS_FIRST, READINESS_LAST)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the declared not-null, key, unique and foreign-key constraints.

    A table's key and not-null constraints share one grouped pass; unique and foreign-key
    constraints take one pass each."""
    results: dict[tuple, int] = {}
    tables = sorted({c[0] for c in CONSTRAINTS})
    for table in tables:
        df = read_table(spark, data_dir, table)
        mine = [c for c in CONSTRAINTS if c[0] == table]
        pk = next((c for c in mine if c[1] == "pk"), None)
        nn = [c for c in mine if c[1] == "not_null"]
        if pk is not None:
            found = W.key_and_null_violations(df, pk[2], [c[2] for c in nn])
            results[(table, "pk", pk[2])] = found["pk"]
            for c in nn:
                results[(table, "not_null", c[2])] = found[("not_null", tuple(c[2]))]
        else:
            for c in nn:
                results[(table, "not_null", c[2])] = int(W.count_violations(df, "not_null", c[2]).first()[0])
        for _, kind, cols, parent, parent_cols in mine:
            if kind in ("unique", "fk"):
                par = read_table(spark, data_dir, parent) if parent else None
                results[(table, kind, cols)] = int(W.count_violations(df, kind, cols, par, parent_cols).first()[0])
    rows = [(t, k, ",".join(c), results[(t, k, c)]) for t, k, c, _, _ in CONSTRAINTS]
    return spark.createDataFrame(rows, "table_name string, kind string, columns string, violations long")


def migrate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per narrowing rule: non-null values and values that no longer fit the target type
    (one pass per table for all of its rules)."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in TYPE_RULES:
        by_table.setdefault(table, []).append((column, target))
    out = None
    for table, rules in by_table.items():
        v = W.type_fits(read_table(spark, data_dir, table), rules).select(F.lit(table).alias("table_name"), "*")
        out = v if out is None else out.unionByName(v)
    return out


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole migration: every table with narrowing rules loaded into its new types, with rejected rows set
    aside, keys checked and one report line for each table."""
    root, report = fresh_path(spark, "migrated"), []
    for table in dict.fromkeys(t for t, _, _ in TYPE_RULES):
        rules = {column: target for t, column, target in TYPE_RULES if t == table}
        counts = W.migrate_table(read_table(spark, data_dir, table), rules, f"{root}/{table}", f"{root}/_rejected/{table}", MIGRATED_KEYS.get(table, ()))
        report.append((table, *counts.values()))
    return spark.createDataFrame(report, "table_name string, n_source long, n_loaded long, n_rejected long, n_key_violations long")


def host_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metrics snapshot: coordinator CPU, mean worker CPU and the worker CPU map."""
    return W.host_load(read_table(spark, data_dir, "host_metrics"), COORDINATOR).select(
        "ctime", "coord_cpu", "worker_avg_cpu", "n_workers", "worker_cpu"
    )


def host_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a host stayed busy, with their length in readings and peak load."""
    return busy_episodes(read_table(spark, data_dir, "host_metrics"))


def score_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian fit of each host's CPU readings; every reading scored with density, CDF and 95% limits."""
    readings = read_table(spark, data_dir, "host_metrics").where(F.col("cpu_user").isNotNull()).distinct()
    fit = readings.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("cpu_user").alias("_mu"), F.stddev_samp("cpu_user").alias("_sd")
    )
    ok = (F.col("_n") > 1) & (F.col("_sd") > 0)
    z = (F.col("cpu_user") - F.col("_mu")) / F.col("_sd")
    lower = F.col("_mu") - F.lit(Z_95) * F.col("_sd")
    upper = F.col("_mu") + F.lit(Z_95) * F.col("_sd")
    return readings.join(fit, "hostname").select(
        "hostname", "ctime", "cpu_user",
        F.when(ok, normal_pdf(z) / F.col("_sd")).alias("pdf"),
        F.when(ok, normal_cdf(z)).alias("cdf"),
        F.when(ok, lower).alias("lower"),
        F.when(ok, upper).alias("upper"),
        F.when(ok, (F.col("cpu_user") < lower) | (F.col("cpu_user") > upper)).otherwise(F.lit(False)).alias("outlier"),
    )


AUDIT_TABLE_CHANGES_SQL = """SELECT schemaname, objname, CAST(statime AS DATE) AS change_date, max(statime) AS last_time,
  arg_max(actionname, (statime, actionname, usename)) AS last_action,
  arg_max(usename, (statime, actionname, usename)) AS last_user, count(*) AS n_events
FROM table_events
WHERE statime > TIMESTAMP '2024-06-01 00:00:00' AND classname = 'pg_class' AND subtype = 'TABLE'
  AND actionname IN ('CREATE', 'ALTER') AND schemaname IN ('public', 'ods', 'dwd', 'mart', 'risk')
  AND NOT regexp_matches(objname, '^.+_1_prt_.+$')
GROUP BY 1, 2, 3"""

AUDIT_FUNCTION_CHANGES_SQL = r"""WITH f AS (
  SELECT logtime, loguser,
    regexp_extract(logdebug, '(?is)^\s*(?:/\*\*.*?\*\*/\s*)?create\s+(?:or\s+replace\s+)?function\s+([\w.]+)\s*\(', 1) AS name
  FROM query_log WHERE logtime >= TIMESTAMP '2024-06-01 00:00:00' AND logdebug IS NOT NULL),
s AS (SELECT logtime, loguser, string_split(name, '.') AS parts FROM f WHERE name <> ''),
n AS (SELECT logtime, loguser,
        lower(CASE WHEN len(parts) = 2 THEN parts[1] ELSE 'public' END) AS schema,
        lower(CASE WHEN len(parts) = 2 THEN parts[2] ELSE parts[1] END) AS function
      FROM s WHERE len(parts) <= 2)
SELECT schema, function, CAST(logtime AS DATE) AS change_date, max(logtime) AS last_time,
       arg_max(loguser, (logtime, loguser)) AS last_user
FROM n WHERE schema IN ('public', 'ods', 'dwd', 'mart', 'risk') GROUP BY 1, 2, 3"""

RECONCILE_ORG_UNITS_SQL = """SELECT u.id, u.name, u.code, u.parent_code,
  EXISTS (SELECT 1 FROM org_master m WHERE m.code = u.code AND m.parent_code IS NOT DISTINCT FROM u.parent_code) AS matched
FROM org_units u"""

PARTITION_READINESS_SQL = """WITH p AS (
  SELECT DISTINCT 'market' AS set_id, 'bars' AS t, tran_date AS d FROM bars
  UNION SELECT 'market', 'holders', stat_date FROM holders
  UNION SELECT 'market', 'nav_points', rpt_date FROM nav_points
  UNION SELECT 'ops', 'host_metrics', CAST(ctime AS DATE) FROM host_metrics
  UNION SELECT 'ops', 'table_events', CAST(statime AS DATE) FROM table_events
  UNION SELECT 'ops', 'query_log', CAST(logtime AS DATE) FROM query_log),
sets AS (SELECT * FROM (VALUES ('market', 3), ('ops', 3), ('idle', 0)) t(set_id, n_members)),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS biz_date),
c AS (SELECT set_id, d, count(DISTINCT t) AS n FROM p GROUP BY 1, 2)
SELECT s.set_id, d.biz_date, CAST(s.n_members AS INTEGER) AS n_members, CAST(coalesce(c.n, 0) AS INTEGER) AS n_present,
       s.n_members > 0 AND coalesce(c.n, 0) = s.n_members AS ready
FROM sets s, days d LEFT JOIN c ON c.set_id = s.set_id AND c.d = d.biz_date"""

CHECK_CONSTRAINTS_SQL = """SELECT 'viewers' AS table_name, 'pk' AS kind, 'user_id' AS columns,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n, bool_or(user_id IS NULL) AS z FROM viewers GROUP BY user_id) WHERE z OR n > 1)::BIGINT AS violations
UNION ALL SELECT 'ratings', 'not_null', 'rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)
UNION ALL SELECT 'ratings', 'fk', 'user_id', (SELECT count(*) FROM ratings r WHERE r.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM viewers v WHERE v.user_id = r.user_id))
UNION ALL SELECT 'bars', 'pk', 'tran_date,code', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n,
  bool_or(tran_date IS NULL OR code IS NULL) AS z FROM bars GROUP BY tran_date, code) WHERE z OR n > 1)::BIGINT
UNION ALL SELECT 'bars', 'not_null', 'volume', (SELECT count(*) FROM bars WHERE volume IS NULL)
UNION ALL SELECT 'holders', 'pk', 'stat_date,code,seqno', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n,
  bool_or(stat_date IS NULL OR code IS NULL OR seqno IS NULL) AS z FROM holders GROUP BY stat_date, code, seqno) WHERE z OR n > 1)::BIGINT
UNION ALL SELECT 'holders', 'not_null', 'percent', (SELECT count(*) FROM holders WHERE percent IS NULL)
UNION ALL SELECT 'org_units', 'pk', 'id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n, bool_or(id IS NULL) AS z
  FROM org_units GROUP BY id) WHERE z OR n > 1)::BIGINT
UNION ALL SELECT 'org_units', 'unique', 'code', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM org_units
  WHERE code IS NOT NULL GROUP BY code) WHERE n > 1)::BIGINT"""

MIGRATE_TYPES_SQL = """SELECT 'holders' AS table_name, 'holder' AS column_name, 'varchar(48)' AS target,
  count(holder) AS n_values, count(*) FILTER (WHERE octet_length(encode(holder)) > 48) AS n_not_fit FROM holders
UNION ALL SELECT 'query_log', 'logdebug', 'varchar(4000)', count(logdebug),
  count(*) FILTER (WHERE octet_length(encode(logdebug)) > 4000) FROM query_log
UNION ALL SELECT 'org_units', 'name', 'varchar(24)', count(name), count(*) FILTER (WHERE octet_length(encode(name)) > 24) FROM org_units
UNION ALL SELECT 'mail_fields', 'value', 'varchar(2000)', count(value),
  count(*) FILTER (WHERE octet_length(encode(value)) > 2000) FROM mail_fields
UNION ALL SELECT 'holders', 'shares', 'decimal(16,4)', count(shares),
  count(*) FILTER (WHERE shares IS NOT NULL AND TRY_CAST(shares AS DECIMAL(16,4)) IS NULL) FROM holders"""

HOST_LOAD_SUMMARY_SQL = """WITH h AS (SELECT hostname, ctime, max(cpu_user) AS cpu FROM host_metrics GROUP BY 1, 2)
SELECT ctime, max(cpu) FILTER (WHERE hostname = 'cdw') AS coord_cpu,
  avg(cpu) FILTER (WHERE hostname <> 'cdw') AS worker_avg_cpu,
  count(*) FILTER (WHERE hostname <> 'cdw') AS n_workers,
  map_from_entries(coalesce(list((hostname, cpu)) FILTER (WHERE hostname <> 'cdw'), [])) AS worker_cpu
FROM h GROUP BY ctime"""

HOST_OVERLOAD_EPISODES_SQL = """WITH r AS (SELECT hostname, ctime, min(cpu_idle) AS idle FROM host_metrics GROUP BY ALL HAVING min(cpu_idle) < 50),
b AS (SELECT *, coalesce(ctime - lag(ctime) OVER w > INTERVAL 60 SECOND, true) AS opens FROM r WINDOW w AS (PARTITION BY hostname ORDER BY ctime)),
e AS (SELECT *, sum(opens::INT) OVER (PARTITION BY hostname ORDER BY ctime) AS episode FROM b)
SELECT hostname, min(ctime) AS start_time, max(ctime) AS end_time, count(*) AS n_readings, 100 - min(idle) AS peak_busy FROM e GROUP BY hostname, episode"""

MIGRATE_TABLES_SQL = """WITH h AS (SELECT *, octet_length(encode(holder)) <= 48 AND (shares IS NULL OR TRY_CAST(shares AS DECIMAL(16,4)) IS NOT NULL) AS fits FROM holders),
k AS (SELECT count(*) AS n, bool_or(stat_date IS NULL OR code IS NULL OR seqno IS NULL) AS z FROM h WHERE fits GROUP BY stat_date, code, seqno),
o AS (SELECT *, octet_length(encode(name)) <= 24 AS fits FROM org_units),
i AS (SELECT count(*) AS n, bool_or(id IS NULL) AS z FROM o WHERE fits GROUP BY id),
t AS (SELECT 'holders' AS table_name, fits FROM h UNION ALL SELECT 'org_units', fits FROM o
  UNION ALL SELECT 'mail_fields', value IS NULL OR octet_length(encode(value)) <= 2000 FROM mail_fields
  UNION ALL SELECT 'query_log', logdebug IS NULL OR octet_length(encode(logdebug)) <= 4000 FROM query_log)
SELECT table_name, count(*) AS n_source, count(*) FILTER (fits) AS n_loaded, count(*) FILTER (NOT fits) AS n_rejected,
  CASE table_name WHEN 'holders' THEN (SELECT coalesce(sum(n), 0) FROM k WHERE n > 1 OR z)
    WHEN 'org_units' THEN (SELECT coalesce(sum(n), 0) FROM i WHERE n > 1 OR z) END::BIGINT AS n_key_violations FROM t GROUP BY table_name"""
