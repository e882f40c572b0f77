"""Jobs over the warehouse's statement log: which tables feed which, which are used, and what a change reaches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import statements as S
from kestrel.sources.tables import fresh_path, read_table


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables feed which, from the loads in the statement log."""
    return S.lineage(S.statement_tables(read_table(spark, data_dir, "query_log")))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, by how many accounts and when last each table was read and loaded: a table that is
    filled but never read can go."""
    return S.usage(S.statement_tables(read_table(spark, data_dir, "query_log")))


def schema_change_impact(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2024, 6, 1)) -> DataFrame:
    """Tables altered since ``start`` and all tables fed from them, directly or through others."""
    path = fresh_path(spark, "statements")
    S.statement_tables(read_table(spark, data_dir, "query_log")).write.parquet(path)
    statements = spark.read.parquet(path)
    return S.change_impact(S.lineage(statements), S.altered_tables(statements, start))


_LOG = r"""WITH RECURSIVE l AS (SELECT DISTINCT logtime, loguser, logdebug FROM query_log WHERE logdebug IS NOT NULL),
p AS (SELECT logtime, loguser, regexp_replace(regexp_replace(logdebug,
    '(''[^'']*'')|/\*(?:[^*]|\*+[^*/])*\*+/|--[^\n]*', '\1 ', 'g'), '''[^'']*''', '', 'g') AS s FROM l),
t AS (SELECT logtime, loguser, regexp_matches(s, '(?i)^\s*(select|with)\b') AS q,
  nullif(lower(regexp_extract(s, '(?i)^\s*insert\s+into\s+([\w.]+)', 1) || regexp_extract(s, '(?i)^\s*create\s+table\s+([\w.]+)\s+as\b', 1)), '') AS raw,
  nullif(lower(regexp_extract(s, '(?i)^\s*alter\s+table\s+(?:if\s+exists\s+)?(?:only\s+)?([\w.]+)', 1)), '') AS changed,
  regexp_extract_all(s, '(?i)\b(?:from|join)\s+(\w[\w.]*)', 1) AS named FROM p),
u AS (SELECT logtime, loguser, q OR raw IS NOT NULL AS reads, if(contains(raw, '.'), raw, 'public.' || raw) AS target,
  if(contains(changed, '.'), changed, 'public.' || changed) AS altered,
  list_distinct(list_transform(named, lambda x: lower(if(contains(x, '.'), x, 'public.' || x)))) AS src FROM t)"""

TABLE_LINEAGE_SQL = f"""{_LOG}
SELECT target, source, count(*) AS n_statements, min(logtime) AS first_time, max(logtime) AS last_time
FROM (SELECT target, unnest(src) AS source, logtime FROM u WHERE target IS NOT NULL) GROUP BY ALL"""

TABLE_USAGE_SQL = f"""{_LOG},
r AS (SELECT unnest(src) AS name, loguser, logtime, true AS r FROM u WHERE reads
  UNION ALL SELECT target, loguser, logtime, false FROM u WHERE target IS NOT NULL)
SELECT name AS table_name, count(*) FILTER (r) AS n_reads, count(*) FILTER (NOT r) AS n_loads, count(DISTINCT loguser) FILTER (r) AS n_readers,
  max(logtime) FILTER (r) AS last_read, max(logtime) FILTER (NOT r) AS last_load FROM r GROUP BY name"""

SCHEMA_CHANGE_IMPACT_SQL = f"""{_LOG},
e AS (SELECT DISTINCT unnest(src) AS source, target FROM u WHERE target IS NOT NULL),
w AS (SELECT DISTINCT altered AS name, altered AS root, 0 AS steps FROM u WHERE altered IS NOT NULL AND logtime >= TIMESTAMP '2024-06-01'
  UNION SELECT e.target, w.root, w.steps + 1 FROM w JOIN e ON e.source = w.name WHERE w.steps < 12)
SELECT name AS table_name, CAST(min(steps) AS INTEGER) AS steps, arg_min(root, (steps, root)) AS altered_table FROM w GROUP BY name"""
