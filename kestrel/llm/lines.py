"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table


def _line_keys(text: Column) -> Column:
    """A 64-bit value for each line without the blanks around it; null for lines of blanks."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(text, "\n", -1), key)


def _n_visible(text: Column) -> Column:
    return F.length(F.translate(text, " \t\r\n", ""))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text",
                     max_share: float = 0.01, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_dropped``, their number.

    A line is boilerplate for a host if more than ``max_share`` of the host's pages hold it, and at
    least ``min_pages`` of them. Texts with the same lines are one page, however many rows have them: a
    text that was copied often makes none of its lines boilerplate. All texts without lines are one page
    too, and a null host is a host of its own. Lines are compared without the blanks around them, blank
    lines stay. Null texts stay null, and no row goes. A column named ``n_dropped`` is replaced.

    A text that would lose more than half of its characters stays whole: it is one of many near copies
    rather than a page with a frame, and its lines would be lost with all of them. Only a text of one
    boilerplate line, once or repeated, becomes empty; longer texts have that line as well.

    A host has at most (lines of its mean page / ``max_share``) boilerplate lines, so its list is small
    however many pages it has. The lists are stored first: their size then decides whether they are
    broadcast or joined by a shuffle.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit(""))
    held = F.coalesce(F.array_distinct(F.array_compact(_line_keys(F.col(text)))), F.array().cast("array<bigint>"))
    pages = docs.select(site.alias("__host"), held.alias("__lines")).distinct()
    total = pages.groupBy("__host").agg(F.count("*").alias("__pages"))
    common = (
        pages.select("__host", F.explode("__lines").alias("__line")).groupBy("__host", "__line").agg(F.count("*").alias("__n"))
        .where(F.col("__n") >= min_pages).join(total, "__host")
        .where(F.col("__n") > max_share * F.col("__pages"))
        .groupBy("__host").agg(F.collect_set("__line").alias("__common"))
    )
    joined = docs.withColumn("__host", site).join(stored(common, "boilerplate"), "__host", "left")
    here = F.array_intersect(_line_keys(F.col(text)), F.col("__common"))
    marked = joined.withColumn("__here", F.when(F.col("__common").isNotNull() & F.col(text).isNotNull(), here))
    lines, keys = F.split(F.col(text), "\n", -1), _line_keys(F.col(text))
    kept = F.filter(F.arrays_zip(lines.alias("line"), keys.alias("key")),
                    lambda z: z["key"].isNull() | ~F.array_contains("__here", z["key"]))
    left = F.array_join("__kept", "\n")
    hit = F.col("__kept").isNotNull() & ((2 * _n_visible(left) >= _n_visible(F.col(text))) | (F.size(held) == 1))
    return (
        marked.withColumn("__kept", F.when(F.size("__here") > 0, kept["line"])).withColumn("__hit", hit)
        .withColumns({
            "n_dropped": F.when(F.col("__hit"), F.size(lines) - F.size("__kept")).otherwise(0),
            text: F.when(F.col("__hit"), left).otherwise(F.col(text)),
        })
        .select(*[c for c in docs.columns if c != "n_dropped"], "n_dropped")
    )


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "n_dropped")


SITE_LINES_SQL = r"""
WITH l AS (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS i FROM documents),
k AS (SELECT *, trim(line, chr(32) || chr(9) || chr(13)) AS bare, length(translate(line, chr(32) || chr(9) || chr(13), '')) AS size FROM l),
f AS (SELECT doc_id, source, bare, min(i) AS i FROM k WHERE bare <> '' GROUP BY doc_id, source, bare),
s AS (SELECT d.doc_id, d.source, coalesce(list(bare ORDER BY i) FILTER (WHERE bare IS NOT NULL), []) AS bares
  FROM documents d LEFT JOIN f ON d.doc_id = f.doc_id GROUP BY d.doc_id, d.source),
p AS (SELECT DISTINCT source, bares FROM s),
h AS (SELECT source, count(*) AS pages FROM p GROUP BY source),
b AS (SELECT source, unnest(bares) AS bare FROM p),
c AS (SELECT b.source, bare FROM b JOIN h ON b.source IS NOT DISTINCT FROM h.source
  GROUP BY b.source, bare, pages HAVING count(*) >= 3 AND count(*) > 0.01 * pages),
m AS (SELECT k.*, c.bare IS NOT NULL AS drop FROM k LEFT JOIN c ON k.source IS NOT DISTINCT FROM c.source AND k.bare = c.bare),
t AS (SELECT doc_id, string_agg(line, chr(10) ORDER BY i) FILTER (WHERE NOT drop) AS text, count_if(drop) AS n,
  2 * coalesce(sum(size) FILTER (WHERE NOT drop), 0) < sum(size) AND count(DISTINCT bare) FILTER (WHERE bare <> '') > 1 AS whole FROM m GROUP BY doc_id)
SELECT d.doc_id, d.source, CASE WHEN whole THEN d.text WHEN d.text IS NOT NULL THEN coalesce(t.text, '') END AS text,
  CASE WHEN whole THEN 0 ELSE coalesce(n, 0) END AS n_dropped
FROM documents d LEFT JOIN t ON d.doc_id = t.doc_id
"""
