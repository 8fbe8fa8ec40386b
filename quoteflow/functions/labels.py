"""Text renderings the reports print: percent returns and calendar spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The period sentence of the report, filled with years, months and days in that
# order. The words are the report's own and stay plural even for 1.
DEFAULT_SPAN_TEMPLATE = "%d anos, %d meses, e %d dias"


def percent_label(value: Column) -> Column:
    """Render a percent return the way the reports print it.

    The value is rounded to two places as ``rint(x * 100) / 100`` (halves to even,
    in double arithmetic), written in plain decimal with two places, one trailing
    ``0`` is dropped, and ``%`` is appended: 1.5 gives ``1.5%``, 10 gives ``10.0%``,
    -0.001 gives ``-0.0%``. A NULL or NaN value gives ``nan%``. The NULL check comes
    first because formatting a NULL does not give NULL.
    """
    rounded = F.rint(value * F.lit(100.0)) / F.lit(100.0)
    text = F.regexp_replace(F.format_string("%.2f", rounded), "0$", "")
    return F.when(value.isNull() | F.isnan(value), F.lit("nan%")).otherwise(F.concat(text, F.lit("%")))


def span_label(years: Column, months: Column, days: Column, template: str = DEFAULT_SPAN_TEMPLATE) -> Column:
    """Render a calendar span with a ``%d`` template; zero parts are kept."""
    return F.format_string(template, years, months, days)
