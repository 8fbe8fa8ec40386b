"""Daily percent returns and the latest return, as window operators.

"Previous" is the previous row of the same instrument in date order, not the
previous calendar day. A return is ``(price / previous - 1) * 100``; a previous
price of 0 (also 0/0) gives NULL instead of an error or an infinity, and the first
row has no previous price. Windows are always partitioned by instrument, so no
history is sorted in a single task; one instrument's daily history is bounded by
its trading days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.labels import percent_label


def percent_change(price: Column, previous: Column) -> Column:
    """``(price / previous - 1) * 100`` in that order; NULL when previous is 0 or NULL."""
    return (F.try_divide(price, previous) - F.lit(1.0)) * F.lit(100.0)


def by_instrument(by: Sequence[str] = ("symbol",), order: str = "trade_date"):
    """Window over each instrument's rows in date order."""
    return Window.partitionBy(*by).orderBy(order)


def previous_price(
    quotes: DataFrame, by: Sequence[str] = ("symbol",), value: str = "price", out: str = "prev_price"
) -> DataFrame:
    """Attach the value on the instrument's previous row in date order."""
    return quotes.withColumn(out, F.lag(value).over(by_instrument(by)))


def with_returns(
    panel: DataFrame, by: Sequence[str] = ("symbol",), value: str = "price", ordinal: str | None = None
) -> DataFrame:
    """Add ``return_pct`` against the previous row; optionally the 0-based row ordinal."""
    w = by_instrument(by)
    out = panel.withColumn("return_pct", percent_change(F.col(value), F.lag(value).over(w)))
    if ordinal:
        out = out.withColumn(ordinal, (F.row_number().over(w) - 1).cast("int"))
    return out


def daily_returns(current: DataFrame) -> DataFrame:
    """Every symbol on its own dates; a missing price counts as 0, as the reports do."""
    filled = current.select("symbol", "trade_date", F.coalesce(F.col("price"), F.lit(0.0)).alias("price"))
    return with_returns(filled).select("symbol", "trade_date", "price", "return_pct")


def latest_return(returns: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each instrument's last date and the return on it, even when that return is NULL.

    An aggregation with ``max_by`` keyed like the returns window, so it reuses that
    window's partitioning.
    """
    return returns.groupBy(*by).agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("return_pct", "trade_date").alias("return_pct"),
    ).withColumn("return_label", percent_label(F.col("return_pct")))


def chart_series(returns: DataFrame) -> DataFrame:
    """One row per instrument: its date-ordered ``(trade_date, return_pct)`` points.

    NULL returns stay as elements. A chart holds one point per calendar date, so its
    size is bounded by the calendar, not by the quote history.
    """
    return returns.groupBy("symbol").agg(
        F.first("series").alias("title"),
        F.array_sort(F.collect_list(F.struct("trade_date", "return_pct"))).alias("points"),
    )
