"""Readers of delimited text, feature tables, text corpora and bitmaps."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.tables import ensure_checkpoint_dir


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = False,
    tag_from_file: str | None = None,
) -> DataFrame:
    """Read delimited records with a declared schema; empty fields become null.

    With ``tag_from_file`` the file name without its extension is added as that column
    (for example the security code of a per-security price file).
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "FAILFAST")
    df = reader.option("nullValue", "").option("emptyValue", "").csv(path)
    if tag_from_file:
        name = F.col("_metadata.file_name")
        df = df.select(F.regexp_replace(name, r"\.[^.]*$", "").alias(tag_from_file), *schema.fieldNames())
    return df


def read_feature_table(spark: SparkSession, path: str, sep: str = "\t", add_bias: bool = False) -> DataFrame:
    """Delimited numeric lines to ``(features array<double>, label double)``; the label is the
    last field and ``add_bias`` prepends 1.0. Every line must have the same number of
    fields (taken from the data); otherwise this raises."""
    fields = F.split(F.col("value"), sep, -1)
    rows = spark.read.text(path).where(F.col("value") != "").select(fields.alias("f"))
    widths = rows.agg(F.min(F.size("f")).alias("lo"), F.max(F.size("f")).alias("hi")).first()
    if widths["lo"] is None:
        return spark.createDataFrame([], "features array<double>, label double")
    if widths["lo"] != widths["hi"]:
        raise ValueError(f"lines have between {widths['lo']} and {widths['hi']} fields")
    width = int(widths["lo"])
    nums = F.transform(F.col("f"), lambda v: v.cast("double"))
    feats = F.slice(nums, 1, width - 1)
    if add_bias:
        feats = F.concat(F.array(F.lit(1.0)), feats)
    return rows.select(feats.alias("features"), F.element_at(nums, width).alias("label"))


def read_text_corpus(spark: SparkSession, root: str, extension: str = ".txt", charset: str = "UTF-8",
                     labels: dict[str, int] | None = None) -> DataFrame:
    """One row per file under ``root`` (recursively) with the given extension:
    ``(path, name, folder, text)``, or with ``labels`` (top folder name -> label) also
    ``label``. Files are decoded with ``charset``; an empty file has an empty text."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{extension}")
        .load(root)
        .select("path", "content")
    )
    # Spark lists empty files but doesn't scan them
    listed = spark.createDataFrame([(unquote(f).replace(":///", ":/"),) for f in files.inputFiles()], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti").withColumn("content", F.lit("").cast("binary"))
    files = files.unionByName(empty)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.rstrip("/").split(":")[-1]) + "/", "")
    out = files.select(
        "path",
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("name"),
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("folder"),
        F.decode(F.col("content"), charset).alias("text"),
    )
    if labels:
        lab = F.lit(None).cast("int")
        for folder, value in labels.items():
            lab = F.when(F.col("folder") == folder, F.lit(value)).otherwise(lab)
        out = out.withColumn("label", lab)
    return out


def read_bitmaps(spark: SparkSession, root: str, extension: str = ".txt") -> DataFrame:
    """Text bitmaps (lines of 0/1 characters) to row-major pixel vectors. The file name
    ``<label>_<id>.txt`` gives the label and the id: ``(id, label, pixels array<double>)``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{extension}")
        .load(root)
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    digits = F.regexp_extract_all(F.decode(F.col("content"), "UTF-8"), F.lit("[01]"), 0)
    return files.select(
        F.regexp_extract(name, r"_(\d+)\.", 1).cast("long").alias("id"),
        F.regexp_extract(name, r"^([^_]+)_", 1).cast("int").alias("label"),
        F.transform(digits, lambda d: d.cast("double")).alias("pixels"),
    )


def _escaped_fields(line: Column, sep: str) -> Column:
    r"""Fields of a line in which ``\\`` stands for a backslash, ``\n`` for a line break and a backslash before
    the separator for the separator itself."""
    end = re.escape(sep)
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"{end}([^{end}\\]*+(?:\\.[^{end}\\]*+)*+)"), 1)

    def plain(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(f"\\{sep}"), F.lit(sep))

    return F.transform(raw, lambda f: F.array_join(F.transform(F.split(f, r"\\\\", -1), plain), "\\"))


def _form(kind: T.DataType) -> tuple[str, str]:
    """``(pattern of a field, what it is called)`` for a column type; any text fits a string."""
    if isinstance(kind, T.StringType):
        return r"(?s)^.*$", "text"
    if isinstance(kind, T.DateType):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "a date"
    if isinstance(kind, T.DecimalType):
        return rf"^[+-]?(?:[0-9]+(?:\.[0-9]{{0,{kind.scale}}}0*)?|\.[0-9]{{1,{kind.scale}}}0*)$", f"a number that fits {kind.simpleString()}"
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return r"^[+-]?[0-9]+$", "an integer"
    raise ValueError(f"no check for fields of type {kind.simpleString()}")


def load_with_rejects(
    spark: SparkSession, path: str, schema: T.StructType, quarantine_path: str, sep: str = "\t",
    max_reject_share: float = 0.05, checks: dict[str, tuple[int, int]] | None = None, escaped: bool = False,
) -> DataFrame:
    """Load delimited records of text, integers, dates and decimals, setting malformed lines aside.

    A line is bad if it does not have exactly one field per schema column, a field is no value of its
    column's type (out of its range included), or outside its ``checks`` range. Text is taken as it stands;
    with ``escaped``, separators, line breaks and backslashes in it are written with a backslash, and any other
    backslash makes the line bad. Bad lines go to ``quarantine_path`` with the raw line and a reason. If they
    exceed ``max_reject_share`` of all lines the load fails and nothing is returned.
    """
    names, line = schema.fieldNames(), F.col("line")
    fields = _escaped_fields(line, sep) if escaped else F.split(line, re.escape(sep), -1)
    known = rf"^[^\\]*+(?:\\[\\n{re.escape(sep)}][^\\]*+)*+$" if escaped else "(?s)^.*$"
    reason = F.when(~line.rlike(known), F.lit("a backslash that escapes nothing"))
    reason = reason.when(F.size("f") != len(names), F.lit(f"expected {len(names)} fields"))
    values = {}
    for i, column in enumerate(schema.fields):
        pattern, kind = _form(column.dataType)
        field = F.get(F.col("f"), i)
        values[column.name] = field.try_cast(column.dataType)
        fits = F.coalesce(field.rlike(pattern), F.lit(False)) & values[column.name].isNotNull()
        reason = reason.when(~fits, F.lit(f"{column.name} is not {kind}"))
    for name, (lo, hi) in (checks or {}).items():
        reason = reason.when(~values[name].between(lo, hi), F.lit(f"{name} outside {lo}..{hi}"))
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line")).withColumn("f", fields)
    typed = lines.select("line", reason.alias("reason"), *[v.alias(n) for n, v in values.items()])
    ensure_checkpoint_dir(spark)
    typed = typed.checkpoint(eager=True)
    counts = typed.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad")).first()
    n, bad = int(counts["n"]), int(counts["bad"])
    if n and bad > max_reject_share * n:
        raise ValueError(f"{bad} of {n} lines rejected, above the limit of {max_reject_share:.0%}")
    typed.where(F.col("reason").isNotNull()).select("line", "reason").write.mode("overwrite").parquet(quarantine_path)
    return typed.where(F.col("reason").isNull()).select(*names)
