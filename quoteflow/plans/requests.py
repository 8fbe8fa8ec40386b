"""Jobs over the report request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import approx
from quoteflow.operators.requests import calendar_spans, dedupe_requests, parse_requests, span_labels
from quoteflow.sources import tables


def dedupe_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id, texts as typed."""
    return dedupe_requests(tables.read_report_requests(spark, tables_dir)).select(
        "request_id", "submitted_at", "start_text", "end_text", "recipient"
    )


def parse_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed day/month/year texts as dates, with ``bad_date`` for unreadable ones."""
    parsed = parse_requests(dedupe_requests(tables.read_report_requests(spark, tables_dir)))
    return parsed.select("request_id", "start_date", "end_date", "error")


def calendar_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole years, months and days of every readable request period."""
    return calendar_spans(parse_requests(dedupe_requests(tables.read_report_requests(spark, tables_dir))))


def span_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period text of every readable request."""
    return span_labels(calendar_span(spark, tables_dir))


def approx_distinct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct recipients per month of submission."""
    return approx.distinct_recipients_by_month(dedupe_requests(tables.read_report_requests(spark, tables_dir)))
