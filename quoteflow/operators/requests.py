"""Report requests: redelivery, typed-date parsing and calendar spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.dates import calendar_span as span_expr
from quoteflow.functions.dates import parse_day_first
from quoteflow.functions.labels import DEFAULT_SPAN_TEMPLATE, span_label


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; redelivered rows are identical, texts stay as typed.

    A hash aggregation on ``request_id``: the result is hash-partitioned by request,
    which later per-request steps reuse without another shuffle.
    """
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date`` (NULL when unreadable) and ``error``."""
    start = parse_day_first(F.col("start_text"))
    end = parse_day_first(F.col("end_text"))
    return (
        requests.withColumn("start_date", start)
        .withColumn("end_date", end)
        .withColumn(
            "error",
            F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("bad_date")),
        )
    )


def calendar_spans(parsed: DataFrame) -> DataFrame:
    """Years, months and days of each readable request period."""
    span = span_expr(F.col("start_date"), F.col("end_date"))
    return parsed.where(F.col("error").isNull()).select(
        "request_id",
        span.getField("years").alias("years"),
        span.getField("months").alias("months"),
        span.getField("days").alias("days"),
    )


def span_labels(spans: DataFrame, template: str = DEFAULT_SPAN_TEMPLATE) -> DataFrame:
    """The period text of each request span."""
    label = span_label(F.col("years"), F.col("months"), F.col("days"), template)
    return spans.select("request_id", label.alias("label"))


def span_label_of(start, end, template: str = DEFAULT_SPAN_TEMPLATE):
    """The period text of a ``(start, end)`` pair of DATE columns."""
    span = span_expr(start, end)
    return span_label(span.getField("years"), span.getField("months"), span.getField("days"), template)
