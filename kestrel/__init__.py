"""kestrel: DataFrame operators for series loading, distributions, classical ML,
record extraction and streaming metrics, built on Spark SQL, MLlib and
Structured Streaming.

Subpackages:
  functions  column expressions shared by the operators
  sources    readers and writers (files, JDBC, layouts, inventories)
  operators  DataFrame-in, DataFrame-out operators
  plans      jobs that bind operators to concrete tables
  streaming  Structured Streaming forms of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
