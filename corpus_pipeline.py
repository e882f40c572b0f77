"""Prepares a corpus for training: from the raw ``documents`` table to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Its result is
written and read again before the next one, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.identifiers import find_identifiers, redact
from kestrel.llm.lines import drop_boilerplate
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import judge_quality, train_quality
from kestrel.llm.storage import stored
from kestrel.llm.tokens import vocabulary
from kestrel.sources.tables import read_table


def _read(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage reads, with all others in one beside them: whatever columns a table has, none
    can clash with those that the stage adds."""
    others = [docs[c] for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(True).alias("__row"), *others).alias("__others"))


def _restored(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, those in ``new`` with another value."""
    def value(column: str) -> Column:
        if column in new:
            return new[column].cast(docs.schema[column].dataType)
        return F.col(column) if column in rows.columns else F.col("__others")[column]

    return rows.select(*[value(c).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the classifier learns from the ``labels`` table.

    Null and empty texts fail the rules and go. Repeated rows are judged alike, every column stays as it
    is, and an empty table stays empty.
    """
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    good = judge_quality(_read(docs, "text"), model).where("kept")
    return _restored(good.select("text", "__others"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; those left without text by that go.

    Null texts stay null, and ``n_chars`` follows the text. Every other column stays as it is, and an empty
    table stays empty.
    """
    cleaned = drop_boilerplate(_read(docs, "source", "text"))
    # one row or none for each document, so that its text is put together once
    left = F.filter(F.array(F.struct("text", "n_dropped")), lambda d: (d["n_dropped"] == 0) | (F.btrim(d["text"], F.lit(" \t\r\n")) != ""))
    cleaned = cleaned.select("source", "__others", F.explode(F.transform(left, lambda d: d["text"])).alias("text"))
    return _restored(cleaned, docs, n_chars=F.length("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or without an id if none has one.

    Equal rows are a group like any other; texts without words are unlike all others and stay. Every column
    stays as it is, and an empty table stays empty.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")  # ids can be missing or repeated
    groups = near_duplicates(rows, "__row").select("__row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and keys replaced by their kind, like ``<email>``.

    No row goes; null texts stay null, and ``n_chars`` follows the text. Every other column stays as it is,
    and an empty table stays empty.
    """
    found = find_identifiers(_read(docs, "text"))
    masked = found.select("__others", F.explode(F.array(redact(F.col("text"), F.col("found")))).alias("text"))  # put together once
    return _restored(masked, docs, n_chars=F.length("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens. Null texts count as empty, repeated
    rows are packed each, and other columns take no part. An empty table has no pieces."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), end=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("identifier masking", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
