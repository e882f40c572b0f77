"""Entropy, information gain and multiway (ID3) decision trees over categorical features.

All open nodes of a tree level are handled by one aggregate over
``(node, feature, value, label)`` counts, so the number of passes is the tree depth,
not the number of nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import ensure_checkpoint_dir

_ZERO_GAIN = 1e-12


def entropy_expr(counts: Column, total: Column) -> Column:
    """-sum p log2 p as an aggregate over rows holding class ``counts`` and the group ``total``."""
    p = counts / total
    return -F.sum(p * F.log2(p))


def _rows(weight: str | None) -> Column:
    """The number of rows in a group; each stands for ``weight`` equal ones where that is given."""
    return F.sum(weight) if weight else F.count(F.lit(1))


def entropy(df: DataFrame, label: str, keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Base-2 entropy of ``label`` per key: ``(keys, n, entropy)``. A row counts ``weight`` times."""
    keys = list(keys)
    c = df.groupBy(*keys, label).agg(_rows(weight).alias("_c"))
    c = c.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    return c.groupBy(*keys).agg(F.first("_n").alias("n"), entropy_expr(F.col("_c"), F.col("_n")).alias("entropy"))


def _feature_values(features: Sequence[str]) -> Column:
    return F.array(*[
        F.struct(F.lit(i).alias("fi"), F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for i, f in enumerate(features)
    ])


def gains(df: DataFrame, features: Sequence[str], label: str, node: str | None = None,
          used: str | None = None, weight: str | None = None) -> DataFrame:
    """Information gain of each feature (per node when ``node`` is given, skipping the
    features listed in the array column ``used``): ``(node, fi, feature, gain)``. A row counts
    ``weight`` times."""
    keys = [node] if node else []
    counted = [weight] if weight else []
    rows = df.select(*keys, *([used] if used else []), label, *counted, F.explode(_feature_values(features)).alias("fv"))
    if used:
        rows = rows.where(~F.array_contains(F.col(used), F.col("fv.feature")))
    rows = rows.select(*keys, label, *counted, "fv.fi", "fv.feature", "fv.value")
    cnt = rows.groupBy(*keys, "fi", "feature", "value", label).agg(_rows(weight).alias("_c"))
    per_value = cnt.withColumn("_nv", F.sum("_c").over(Window.partitionBy(*keys, "fi", "value"))).groupBy(
        *keys, "fi", "feature", "value"
    ).agg(F.first("_nv").alias("_nv"), entropy_expr(F.col("_c"), F.col("_nv")).alias("_hv"))
    node_h = entropy(df, label, keys, weight).withColumnRenamed("n", "_n").withColumnRenamed("entropy", "_h")
    if keys:
        cond = per_value.join(node_h, keys)
    else:
        top = node_h.first()
        cond = per_value.withColumn("_n", F.lit(top["_n"])).withColumn("_h", F.lit(float(top["_h"] or 0.0)))
    return cond.groupBy(*keys, "fi", "feature").agg(
        (F.first("_h") - F.sum(F.col("_nv") / F.col("_n") * F.col("_hv"))).alias("gain")
    )


def id3(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Multiway tree: split on the unused feature with the largest gain (first in feature
    order on ties), one child per value present; a node is a leaf when its labels agree,
    no feature is left, or the best gain is 0. Leaves carry the majority label (ties to
    the smallest). Returns ``(path, depth, n, split_feature, label)``.

    Equal rows are counted once and for all, so the levels work on a table that has a row for
    each combination of values, however many rows there are."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.groupBy(*features, label).agg(F.count("*").alias("_rows")).withColumn("path", F.lit("")).withColumn("used", F.array().cast("array<string>")).checkpoint(eager=True)
    out = None
    depth = 0
    while True:
        labels = rows.groupBy("path", label).agg(F.sum("_rows").alias("_c"))
        stats = labels.groupBy("path").agg(
            F.sum("_c").alias("n"),
            F.count(F.lit(1)).alias("_k"),
            F.min(F.struct(-F.col("_c"), F.col(label).alias("l")))["l"].alias("_major"),
        )
        used_n = rows.groupBy("path").agg(F.size(F.first("used")).alias("_used"))
        g = gains(rows, features, label, node="path", used="used", weight="_rows")
        best = g.groupBy("path").agg(F.max(F.struct(F.col("gain"), -F.col("fi"), F.col("feature").alias("f"))).alias("_b"))
        dec = (
            stats.join(used_n, "path").join(best, "path", "left")
            .withColumn(
                "split_feature",
                F.when(
                    (F.col("_k") > 1) & (F.col("_used") < len(features)) & (F.col("_b.gain") > _ZERO_GAIN),
                    F.col("_b.f"),
                ),
            )
            .select("path", F.lit(depth).alias("depth"), "n", "split_feature",
                    F.when(F.col("split_feature").isNull(), F.col("_major")).alias("label"))
            .checkpoint(eager=True)
        )
        out = dec if out is None else out.unionByName(dec)
        splits = dec.where(F.col("split_feature").isNotNull()).select("path", "split_feature")
        if splits.isEmpty():
            break
        value_of = F.lit(None).cast("string")
        for f in features:
            value_of = F.when(F.col("split_feature") == f, F.col(f).cast("string")).otherwise(value_of)
        seg = F.concat(F.col("split_feature"), F.lit("="), value_of)
        rows = (
            rows.join(splits, "path")
            .withColumn("path", F.when(F.col("path") == "", seg).otherwise(F.concat(F.col("path"), F.lit("/"), seg)))
            .withColumn("used", F.array_union(F.col("used"), F.array(F.col("split_feature"))))
            .drop("split_feature")
            .checkpoint(eager=True)
        )
        depth += 1
    return out.select("path", F.col("depth").cast("int").alias("depth"), F.col("n").cast("long").alias("n"),
                      "split_feature", F.col("label").cast("string").alias("label"))
