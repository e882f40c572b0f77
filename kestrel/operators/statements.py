"""Which tables the statements of a log read and load, and what follows from that.

Statements are taken apart with column expressions: comments and strings go first, then a statement's opening
words tell what it does, and the names after FROM and JOIN what it reads. Only those names are shuffled,
never the statements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import wall_clock
from kestrel.sources.tables import fresh_path, spread

_WORD = r"[\p{L}_][\p{L}\p{N}_$]*+"
_NAME = rf"{_WORD}(?:\.{_WORD})?+"
# Strings and comments in the order in which they begin, so that neither is looked for inside the other.
_STRING_OR_COMMENT = r"('[^']*+(?:'|\z))|/\*(?s:.*?)(?:\*/|\z)|--[^\n]*+"
_LOAD = rf"(?i)^\s*+(?:insert\s++into\s++({_NAME})|create\s++table\s++({_NAME})\s++as\b)"
_ALTER = rf"(?i)^\s*+alter\s++table\s++(?:if\s++exists\s++)?+(?:only\s++)?+({_NAME})"
# A list such as ``FROM a x, b AS y``; a name before a bracket is a function.
_SOURCES = rf"(?i)\b(?:from|join)\s++({_NAME}(?!\s*+[(.])(?:(?:\s++(?:as\s++)?+{_WORD})?\s*+,\s*+{_NAME}(?!\s*+[(.]))*+)"
_DEFINED = rf"(?i)(?:\bwith|\brecursive|,)\s++({_WORD})\s*+(?:\([^()]*+\)\s*+)?+as\s*+(?:not\s++)?+(?:materialized\s*+)?+\("


def plain_statement(text: Column) -> Column:
    """The statement without its comments, and with its strings empty."""
    return F.regexp_replace(F.regexp_replace(text, _STRING_OR_COMMENT, "$1 "), r"'[^']*+(?:'|\z)", "''")


def full_name(name: Column, schema: str = "public") -> Column:
    """``schema.table`` in lower case; a table alone is in ``schema``. Null for an empty name."""
    return F.when(name != "", F.lower(F.when(F.contains(name, F.lit(".")), name).otherwise(F.concat(F.lit(f"{schema}."), name))))


def statement_tables(log: DataFrame) -> DataFrame:
    """What each different row of a log ``(logtime, loguser, logdebug)`` does: ``(logtime, loguser, target,
    altered, sources, reads)``.

    ``target`` is the table that an INSERT INTO or CREATE TABLE ... AS loads, ``altered`` the one of an ALTER
    TABLE. ``sources`` are the different tables named after FROM or JOIN, subqueries included, in loads and in
    statements that begin SELECT or WITH (``reads`` is true for both). Names that a WITH clause defines are no
    tables. Statements that do none of this, and null ones, give no row.
    """
    kinds = r"(?i)\b(?:select|with|insert|create\s+table|alter)\b"
    rows = log.where(F.col("logdebug").rlike(kinds)).select("logtime", "loguser", "logdebug")
    sql = F.col("sql")
    named = F.flatten(F.transform(F.regexp_extract_all(sql, F.lit(_SOURCES), 1), lambda s: F.transform(
        F.split(s, r"\s*,\s*"), lambda t: F.regexp_extract(t, rf"^{_NAME}", 0))))
    defined = F.transform(F.regexp_extract_all(sql, F.lit(_DEFINED), 1), F.lower)
    tables = F.array_distinct(F.transform(F.filter("named", lambda t: ~F.array_contains("defined", F.lower(t))), lambda t: full_name(t)))
    parsed = (
        spread(rows).select("logtime", "loguser", F.md5("logdebug").alias("digest"), plain_statement(F.col("logdebug")).alias("sql"))
        .withColumn("target", full_name(F.concat(F.regexp_extract(sql, _LOAD, 1), F.regexp_extract(sql, _LOAD, 2)))).withColumn("altered", full_name(F.regexp_extract(sql, _ALTER, 1)))
        .withColumn("reads", F.col("target").isNotNull() | sql.rlike(r"(?i)^\s*(?:select|with)\b"))
        .where(F.col("reads") | F.col("altered").isNotNull())
        .withColumn("named", F.when(F.col("reads"), named).otherwise(F.array().cast("array<string>"))).withColumn("defined", defined)
    )
    columns = ["logtime", "loguser", "target", "altered", "reads"]
    return parsed.select(*columns, "digest", tables.alias("sources")).distinct().drop("digest")


def lineage(statements: DataFrame) -> DataFrame:
    """``(target, source, n_statements, first_time, last_time)`` for every table that a load reads."""
    pairs = statements.where(F.col("target").isNotNull()).select("target", F.explode("sources").alias("source"), "logtime")
    return pairs.groupBy("target", "source").agg(
        F.count("*").alias("n_statements"), F.min("logtime").alias("first_time"), F.max("logtime").alias("last_time"))


def usage(statements: DataFrame) -> DataFrame:
    """How often, by how many accounts and when last each table was read and loaded."""
    def role(name: Column, read: bool) -> Column:
        return F.struct(name.alias("table_name"), F.lit(read).alias("read"))

    def when(read: bool) -> Column:
        return F.when(F.col("read") == read, F.col("logtime"))

    roles = F.concat(F.transform("sources", lambda s: role(s, True)), F.filter(F.array(role(F.col("target"), False)), lambda r: r["table_name"].isNotNull()))
    uses = statements.where("reads").select("logtime", "loguser", F.inline(roles))
    per_user = uses.groupBy("table_name", "loguser").agg(
        F.count(when(True)).alias("reads"), F.count(when(False)).alias("loads"), F.max(when(True)).alias("last_read"), F.max(when(False)).alias("last_load"))
    return per_user.groupBy("table_name").agg(
        F.sum("reads").alias("n_reads"), F.sum("loads").alias("n_loads"), F.count_if(F.col("reads") > 0).alias("n_readers"),
        F.max("last_read").alias("last_read"), F.max("last_load").alias("last_load"))


def change_impact(feeds: DataFrame, altered: DataFrame) -> DataFrame:
    """``(table_name, steps, altered_table)``: the altered tables, and every table fed from one.

    ``feeds`` has ``(source, target)``, ``altered`` a ``table_name``. ``steps`` is the smallest number of feeds
    to the table, and ``altered_table`` the first in text order that many steps away. Each round follows the
    feeds of the tables reached last, so cycles end and a round's work is that of its new tables.
    """
    spark, root = feeds.sparkSession, fresh_path(feeds.sparkSession, "impact")
    feeds.select("source", "target").where("source <> target").distinct().write.parquet(f"{root}/feeds")
    edges = spark.read.parquet(f"{root}/feeds")
    found, steps = altered.select("table_name", F.col("table_name").alias("altered_table")).where("table_name IS NOT NULL").distinct(), 0
    schema = "table_name string, altered_table string, steps int"
    while True:
        found.write.parquet(f"{root}/reached/steps={steps}")
        last = spark.read.schema("table_name string, altered_table string").parquet(f"{root}/reached/steps={steps}")
        reached = spark.read.schema(schema).option("basePath", f"{root}/reached").parquet(f"{root}/reached")
        if last.isEmpty():
            return reached.select("table_name", "steps", "altered_table")
        following = last.join(edges, F.col("table_name") == F.col("source")).groupBy("target").agg(F.min("altered_table").alias("altered_table"))
        found = following.withColumnRenamed("target", "table_name").join(reached.select("table_name"), "table_name", "left_anti")
        steps += 1


def altered_tables(statements: DataFrame, start: dt.datetime) -> DataFrame:
    """The tables that a statement from ``start`` on alters."""
    return statements.where(F.col("altered").isNotNull() & (F.col("logtime") >= wall_clock(start))).select(F.col("altered").alias("table_name")).distinct()
