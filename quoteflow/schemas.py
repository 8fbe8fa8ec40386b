"""Declared schemas of the landed tables and of the operator outputs.

Readers always pass these schemas instead of inferring types, so a file with an
unexpected column type fails loudly instead of silently changing a plan.
"""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

DAILY_QUOTES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("cond", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("start_text", T.StringType()),
        T.StructField("end_text", T.StringType()),
        T.StructField("recipient", T.StringType()),
    ]
)

TABLES = {
    "instruments": INSTRUMENTS,
    "daily_quotes": DAILY_QUOTES,
    "ticks": TICKS,
    "report_requests": REPORT_REQUESTS,
}

CHART_POINT = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("return_pct", T.DoubleType()),
    ]
)

CHART = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("points", T.ArrayType(CHART_POINT)),
    ]
)
