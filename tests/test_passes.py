import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import passes


@pytest.mark.parametrize("parts", [1, 7, 150])
def test_one_vector_whatever_the_partitions(spark, monkeypatch, parts):
    monkeypatch.setattr(passes, "FAN_IN", 4)
    rows = spark.range(500).select(F.array("id", F.col("id") * 2).alias("v")).repartition(parts)
    received = []
    frame = type(rows)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: received.append(collect(df)) or received[-1])
    total = passes.combined(rows, lambda b: passes.matrix(b.column(0)).sum(0), kind="long")
    assert total.tolist() == [124750, 249500] and len(received) == 1 and len(received[0]) <= 4
    largest = passes.combined(rows, lambda b: passes.matrix(b.column(0)).max(0), combine=np.maximum)
    assert largest.tolist() == [499, 998]
    assert passes.combined(rows.limit(0), lambda b: np.zeros(1)) is None
