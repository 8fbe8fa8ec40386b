"""Date expressions: day-first text parsing and calendar spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A typed date is day, month and year separated by slashes: one or two ASCII digits
# for the day and the month, exactly four for the year, and nothing else.
DAY_FIRST_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"


def parse_day_first(text: Column) -> Column:
    """Parse ``d/m/yyyy`` text to a DATE, or NULL when it is not a real date.

    The shape check rejects padding, other separators, two-digit years, full-width
    digits and trailing text; the parser rejects impossible days such as 31/04; the
    year check rejects year 0000, which the parser alone would accept.
    """
    parsed = F.try_to_date(text, DAY_FIRST_FORMAT)
    return F.when(text.rlike(DAY_FIRST_SHAPE) & (F.year(parsed) >= 1), parsed)


def calendar_span(start: Column, end: Column) -> Column:
    """Whole years, months and days from ``start`` to ``end``, clipping at month ends.

    ``m`` is the largest month count with ``start + m months <= end`` (for reversed
    periods the smallest with ``start + m months >= end``); adding months keeps the
    day and clips it to the target month's last day. Years are ``m`` divided by 12
    truncated toward zero, months the rest, and days what is left after adding ``m``
    months. Returns ``STRUCT<years INT, months INT, days INT>``.
    """
    m0 = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    m = (
        F.when((end >= start) & (F.add_months(start, m0) > end), m0 - 1)
        .when((end < start) & (F.add_months(start, m0) < end), m0 + 1)
        .otherwise(m0)
    )
    years = (F.signum(m) * F.floor(F.abs(m) / 12)).cast("int")
    months = (m - years * 12).cast("int")
    days = F.datediff(end, F.add_months(start, m)).cast("int")
    return F.struct(years.alias("years"), months.alias("months"), days.alias("days"))
