"""Declared schemas of the landed tables, so readers never infer types."""

from pyspark.sql import types as T

BARS = T.StructType(
    [
        T.StructField("tran_date", T.DateType()),
        T.StructField("code", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType()),
        T.StructField("change_rate", T.DoubleType()),
        T.StructField("turnover_rate", T.DoubleType()),
    ]
)

HOLDERS = T.StructType(
    [
        T.StructField("stat_date", T.DateType()),
        T.StructField("code", T.StringType()),
        T.StructField("seqno", T.IntegerType()),
        T.StructField("holder", T.StringType()),
        T.StructField("shares", T.DoubleType()),
        T.StructField("percent", T.DoubleType()),
        T.StructField("up_and_down", T.StringType()),
        T.StructField("ud_percent", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("share", T.IntegerType()),
        T.StructField("value_type", T.StringType()),
    ]
)

NAV_POINTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("rpt_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

HOST_METRICS = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("ctime", T.TimestampNTZType()),
        T.StructField("mem_total", T.LongType()),
        T.StructField("mem_used", T.LongType()),
        T.StructField("mem_actual_used", T.LongType()),
        T.StructField("mem_actual_free", T.LongType()),
        T.StructField("cpu_sys", T.DoubleType()),
        T.StructField("cpu_user", T.DoubleType()),
        T.StructField("cpu_idle", T.DoubleType()),
    ]
)

TABLE_EVENTS = T.StructType(
    [
        T.StructField("statime", T.TimestampNTZType()),
        T.StructField("schemaname", T.StringType()),
        T.StructField("objname", T.StringType()),
        T.StructField("usename", T.StringType()),
        T.StructField("actionname", T.StringType()),
        T.StructField("classname", T.StringType()),
        T.StructField("subtype", T.StringType()),
    ]
)

QUERY_LOG = T.StructType(
    [
        T.StructField("logtime", T.TimestampNTZType()),
        T.StructField("loguser", T.StringType()),
        T.StructField("logdebug", T.StringType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)

MAIL_FIELDS = T.StructType(
    [
        T.StructField("msg_id", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
