"""Ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned only by a key sends every row of that key to one task. The
helpers here split each key's ordered rows into coarse buckets (for example the
month of a date), scan inside each bucket in parallel, and then carry each
bucket's summary forward through a small per-key table of bucket summaries. The
carry is joined back on (key, bucket), which is already the partitioning of the
bucketed rows, so the large side is not shuffled again.

Global order (no key at all) uses range partitioning: each range partition is
numbered locally and shifted by the row counts of the partitions before it. That
offset table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.tables import ensure_checkpoint_dir

_BKT = "_scan_bucket"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def with_running_product(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    factor: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out`` = product of ``factor`` over each key's rows up to and including this one.

    ``bucket`` must be non-decreasing in ``order`` within a key (for a date, its month).
    """
    keys = _cols(keys)
    base = df.withColumn(_BKT, bucket).withColumn("_scan_f", factor)
    inside = Window.partitionBy(*keys, _BKT).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_scan_local", F.product("_scan_f").over(inside))
    # the bucket total is the running value at the bucket's last row; taking it from the
    # windowed rows keeps one shuffle for both uses
    totals = local.groupBy(*keys, _BKT).agg(F.max_by("_scan_local", F.col(order)).alias("_scan_tot"))
    before = Window.partitionBy(*keys).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, _BKT, F.coalesce(F.product("_scan_tot").over(before), F.lit(1.0)).alias("_scan_carry")
    )
    return (
        local.join(carry, [*keys, _BKT])
        .withColumn(out, F.col("_scan_carry") * F.col("_scan_local"))
        .drop(_BKT, "_scan_f", "_scan_local", "_scan_carry")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the key's next row in ``order`` (null on the last)."""
    keys = _cols(keys)
    base = df.withColumn(_BKT, bucket)
    inside = Window.partitionBy(*keys, _BKT).orderBy(order)
    nxt = base
    for c in [order, *cols]:
        nxt = nxt.withColumn(f"_scan_n_{c}", F.lead(c).over(inside))
    firsts = nxt.groupBy(*keys, _BKT).agg(
        F.min_by(F.struct(*[F.col(c) for c in [order, *cols]]), F.col(order)).alias("_scan_first")
    )
    following = Window.partitionBy(*keys).orderBy(_BKT)
    carry = firsts.select(*keys, _BKT, F.lead("_scan_first").over(following).alias("_scan_carry"))
    joined = nxt.join(carry, [*keys, _BKT])
    for c in [order, *cols]:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col(f"_scan_n_{order}").isNotNull(), F.col(f"_scan_n_{c}")).otherwise(
                F.col(f"_scan_carry.{c}")
            ),
        )
    return joined.drop(_BKT, "_scan_carry", *[f"_scan_n_{c}" for c in [order, *cols]])


def with_global_position(df: DataFrame, order: Sequence[str], out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order ``order``.

    Rows equal on every ``order`` column get consecutive positions in an unspecified
    order. The numbered rows are checkpointed so that both uses of the partition
    layout (counting and numbering) see the same partitions.
    """
    order = _cols(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_scan_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_scan_mid"), 33)
    local = F.col("_scan_mid") - F.shiftleft(part, 33)
    counts = numbered.groupBy(part.alias("_scan_part")).agg(F.count(F.lit(1)).alias("_scan_n"))
    offsets = counts.select(
        "_scan_part",
        (
            F.sum("_scan_n").over(Window.orderBy("_scan_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_scan_n")
        ).alias("_scan_off"),
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_scan_part"))
        .withColumn(out, F.col("_scan_off") + local)
        .drop("_scan_mid", "_scan_part", "_scan_off")
    )


def with_global_running_sums(
    df: DataFrame, order: Sequence[str], cols: Sequence[str], prefix: str = "cum_", partitions: int | None = None
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over all rows up to and including this one in
    the total order ``order`` (rows equal on ``order`` are summed in an unspecified order).

    Range partitions are scanned locally, checkpointed, and shifted by the totals of the
    partitions before them (one row per partition, broadcast).
    """
    order = _cols(order)
    cols = list(cols)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(
        list(ordered.schema.fields)
        + [T.StructField(f"_loc_{c}", T.DoubleType()) for c in cols]
        + [T.StructField("_scan_part", T.IntegerType())]
    )

    def scan(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry = {c: 0.0 for c in cols}
        for pdf in batches:
            for c in cols:
                s = pdf[c].astype("float64").fillna(0.0).cumsum() + carry[c]
                if len(s):
                    carry[c] = float(s.iloc[-1])
                pdf[f"_loc_{c}"] = s
            pdf["_scan_part"] = part
            yield pdf

    local = ordered.mapInPandas(scan, schema).checkpoint(eager=True)
    totals = local.groupBy("_scan_part").agg(*[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_scan_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_scan_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0.0)).alias(f"_o_{c}") for c in cols]
    )
    out = local.join(F.broadcast(offsets), "_scan_part")
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_loc_{c}") + F.col(f"_o_{c}"))
    return out.drop("_scan_part", *[f"_loc_{c}" for c in cols], *[f"_o_{c}" for c in cols])


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``<prefix><c>`` = sum of ``c`` over the key's rows up to and including this one
    in ``order``. ``bucket`` must be non-decreasing in ``order`` within a key."""
    keys = _cols(keys)
    base = df.withColumn(_BKT, bucket)
    inside = Window.partitionBy(*keys, _BKT).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base
    for c in cols:
        local = local.withColumn(f"_scan_l_{c}", F.sum(c).over(inside))
    totals = local.groupBy(*keys, _BKT).agg(*[F.max_by(f"_scan_l_{c}", F.col(order)).alias(f"_scan_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, _BKT, *[F.coalesce(F.sum(f"_scan_t_{c}").over(before), F.lit(0)).alias(f"_scan_c_{c}") for c in cols]
    )
    out = local.join(carry, [*keys, _BKT])
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_scan_c_{c}") + F.col(f"_scan_l_{c}"))
    return out.drop(_BKT, *[f"_scan_l_{c}" for c in cols], *[f"_scan_c_{c}" for c in cols])


def with_running_max(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out`` = the largest ``col`` over each key's rows up to and including this one."""
    keys = _cols(keys)
    base = df.withColumn(_BKT, bucket)
    inside = Window.partitionBy(*keys, _BKT).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_scan_lmax", F.max(col).over(inside))
    totals = local.groupBy(*keys, _BKT).agg(F.max("_scan_lmax").alias("_scan_tmax"))
    before = Window.partitionBy(*keys).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _BKT, F.max("_scan_tmax").over(before).alias("_scan_cmax"))
    return (
        local.join(carry, [*keys, _BKT])
        .withColumn(out, F.greatest(F.col("_scan_lmax"), F.col("_scan_cmax")))
        .drop(_BKT, "_scan_lmax", "_scan_cmax")
    )
