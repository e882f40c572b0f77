"""Mixing of sources to target weights.

Every source is to have its share of the mix, but no text may be repeated too often. Shares are poured like
water: a source that reaches its limit is closed there, and what it can't take rises in the others. Whole
repetitions and a seeded choice of documents then turn each source's target into a number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.operators.scan import with_global_position
from kestrel.sources.tables import read_table

BUCKET_BITS = 47  # of the 63 bits of a hash; the others number the buckets


def source_targets(sources: DataFrame, max_epochs: float = 3) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``: shares of the sizes' total in proportion to
    weight, none above ``max_epochs`` times its source's size.

    Each round adds up what the closed sources take and the weights of the others, which gives a higher
    level; it ends when no further source closes. A weight that is null or negative counts as 0.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_epochs)), F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0))
    level, closed = 0.0, -1
    while True:
        full = limit <= weight * level
        now = sources.agg(
            F.sum("source_size").alias("total"), F.count_if(full).alias("closed"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("taken"), F.sum(F.when(full, 0.0).otherwise(weight)).alias("open")).first()
        if now["closed"] == closed or not now["open"]:
            return sources.withColumn("target", F.least(limit, weight * level))
        level, closed = (now["total"] - now["taken"]) / now["open"], now["closed"]


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id",
                max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, its source's ``target`` and ``repeats``, how often the mix takes each.

    ``weights`` has one row of ``source`` and ``weight`` for each source; null is a source like any other,
    and one without a row gets nothing. All documents of a source are repeated as often as its size fits
    into its target. For the rest, those with the smallest seeded hash of ``key`` are taken once more, until
    one document more or less wouldn't bring the target nearer. None is repeated more than ``max_epochs``
    times. Rows with equal keys are taken alike, and null sizes count as 0. An empty table gives no rows.
    Other columns are kept; ones named like the three results are replaced.
    """
    docs = docs.drop("source_size", "target", "repeats")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    bucket = F.shiftright("draw", BUCKET_BITS)
    drawn = docs.select(F.col(source).alias("of"), F.coalesce(F.col(size), F.lit(0)).alias("words"), draw.alias("draw"))
    buckets = stored(drawn.groupBy("of", bucket.alias("bucket")).agg(F.sum("words").alias("words")), "bucket-sizes")
    named = weights.select(F.col(source).alias("named"), "weight")
    same = F.col("of").eqNullSafe(F.col("named"))
    sizes = buckets.groupBy("of").agg(F.sum("words").alias("source_size")).join(named, same, "left").drop("named")
    targets = source_targets(stored(sizes, "source-sizes"), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = stored(targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                  .withColumnRenamed("of", "named"), "source-targets")

    # the bucket in which a source's rest is used up, then the last document taken in it
    upto = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)  # 65,536 rows at most
    last = (buckets.withColumn("upto", F.sum("words").over(upto)).join(plan.select("named", "rest"), same)
            .withColumn("left", F.col("rest") - (F.col("upto") - F.col("words"))).where((F.col("left") > 0) & (F.col("rest") <= F.col("upto")))
            .select("named", F.col("bucket").alias("last"), "left"))
    inside = drawn.join(last, same & (bucket == F.col("last"))).groupBy("named", "last", "left", "draw").agg(F.sum("words").alias("words"))
    miss = F.abs(F.sum("words").over(Window.partitionBy("named").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)) - F.col("left"))
    best = (inside.withColumn("miss", miss).groupBy("named", "last", "left")
            .agg(F.min("miss").alias("miss"), F.min_by("draw", F.struct("miss", "draw")).alias("draw")))
    none = F.shiftleft("last", BUCKET_BITS) - 1
    cuts = best.select(F.col("named").alias("of"), F.when(F.col("left") <= F.col("miss"), none).otherwise(F.col("draw")).alias("cut"))
    plan = plan.join(cuts, same, "left").drop("of").select("named", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))
    return (docs.join(stored(plan, "source-cuts"), F.col(source).eqNullSafe(F.col("named")))
            .withColumn("repeats", F.col("whole") + (draw <= F.col("cut")).cast("long")).drop("named", "whole", "cut"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source: in text order, sources weigh 5, 2, 1, 5 and so on, one without a name last.

    A document's size is its number of words. ``taken`` is how many of them the mix holds, repeats included.
    """
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    docs = stored(docs, "document-sizes")
    sources = docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    turn = F.get(F.array(*map(F.lit, (5, 2, 1))), (F.col("turn") % 3).cast("int"))
    weights = with_global_position(sources, ["unnamed", "source"], "turn").select("source", turn.alias("weight"))
    mixed = mix_sources(docs, weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
