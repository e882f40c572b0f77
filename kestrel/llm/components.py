"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, both longs; a component is named by its
    smallest node. Null nodes, loops and repeated links are left out.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Neighbours of a hub stay rows of a join, so no
    task holds them all, and the number of links never grows.
    """
    known = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a AND b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(least, "a")
        smaller = handed.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        known = stored(least.select("a", F.col("m").alias("b")).union(smaller).distinct(), "links")
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = known.select(F.col("b").alias("node")).distinct()
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
