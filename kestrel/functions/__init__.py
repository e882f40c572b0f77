"""Column expressions shared by the operators."""

import datetime as _dt

from pyspark.sql import Column as _Column
from pyspark.sql import functions as _F


def wall_clock(value: _dt.datetime) -> _Column:
    """A zone-free timestamp literal (``timestamp_ntz``) for a naive datetime, independent of
    the Python process's and the Spark session's time zones."""
    return _F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
