"""Which rows of a vector table can be computed with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (the shorter of equally common ones) and only
    finite numbers, with the vector as doubles, and that length. Null and empty vectors take no part;
    without any usable row the length is 0."""
    wide = F.col(vector).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where((F.size(vector) > 0) & finite).withColumn(vector, wide)
    common = sound.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    return sound.where(F.size(vector) == width), width
