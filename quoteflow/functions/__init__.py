"""Column expressions shared by the operators; all built-in, all JVM-side."""

from quoteflow.functions.dates import calendar_span, parse_day_first
from quoteflow.functions.labels import percent_label, span_label
from quoteflow.functions.names import column

__all__ = ["calendar_span", "column", "parse_day_first", "percent_label", "span_label"]

