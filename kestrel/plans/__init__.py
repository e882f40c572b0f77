"""Jobs that bind the operators to concrete tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables under ``data_dir`` and returns its result lazily.
"""
