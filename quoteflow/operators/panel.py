"""The aligned panel: report instruments on one shared calendar.

The calendar is the union of the instruments' quote dates: every date on which at
least one of them has a current quote (even one with a missing price). The panel
has one row per instrument and calendar date; a cell without a usable price is
NULL until a gap policy fills it (zero) or drops its date.

The panel is long (``symbol, trade_date, price``); ``pivot_wide`` gives the wide
form with one column per series. Its size is bounded by calendar days times the
number of report instruments, whatever the size of the quote history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import column
from quoteflow.operators.quotes import ReportInstrument, current_quotes, filter_symbols


def report_quotes(quotes: DataFrame, report: Sequence[ReportInstrument], field: str = "adj_close") -> DataFrame:
    """Current quotes of the report instruments; the symbol filter runs before the aggregation."""
    return current_quotes(filter_symbols(quotes, [i.symbol for i in report]), field)


def calendar_dates(current: DataFrame) -> DataFrame:
    """Distinct dates on which any of the given quotes exists."""
    return current.select("trade_date").distinct()


def align_calendar(current: DataFrame, report: Sequence[ReportInstrument]) -> DataFrame:
    """One row per report instrument and calendar date, NULL price where it lacks one.

    The quotes are read once: each date gathers its own, at most one per instrument, and
    is then expanded into the instrument list. ``has_quote`` tells a missing quote from a
    quote with a missing price.
    """
    names = current.sparkSession.createDataFrame(
        [(i.symbol, i.series, i.display_name, i.position) for i in report],
        "symbol string, series string, display_name string, position int",
    )
    by_date = current.groupBy("trade_date").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", F.struct("price")))).alias("quotes")
    )
    symbols = F.array(*[F.lit(i.symbol) for i in report]).cast("array<string>")
    grid = by_date.select("trade_date", "quotes", F.explode(symbols).alias("symbol"))
    quote = F.try_element_at("quotes", F.col("symbol"))
    cells = grid.select("symbol", "trade_date", quote["price"].alias("price"), quote.isNotNull().alias("has_quote"))
    return cells.join(F.broadcast(names), "symbol").select(
        "symbol", "series", "display_name", "position", "trade_date", "price", "has_quote"
    )


def gap_cells(aligned: DataFrame) -> DataFrame:
    """Panel cells without a price: ``no_quote`` or ``missing_price``."""
    return aligned.where(F.col("price").isNull()).select(
        "symbol",
        "trade_date",
        F.when(F.col("has_quote"), F.lit("missing_price")).otherwise(F.lit("no_quote")).alias("reason"),
    )


def fill_missing(aligned: DataFrame, value: float = 0.0) -> DataFrame:
    """Zero-fill policy: every missing price becomes ``value``; nothing is dropped."""
    return aligned.withColumn("price", F.coalesce(F.col("price"), F.lit(float(value))))


def drop_incomplete(aligned: DataFrame, n_instruments: int) -> DataFrame:
    """Drop policy: keep only dates on which every report instrument has a price.

    The per-date count is a window partitioned by date, so each task holds only the
    few cells of its dates.
    """
    priced = F.count("price").over(Window.partitionBy("trade_date"))
    return aligned.withColumn("_priced", priced).where(F.col("_priced") == n_instruments).drop("_priced")


def pivot_wide(panel: DataFrame, report: Sequence[ReportInstrument], date_column: str = "trade_date") -> DataFrame:
    """One row per date, one price column per series in report order.

    The series list is given, so the pivot needs no discovery job.
    """
    by_symbol = {i.symbol: i.series for i in report}
    wide = (
        panel.groupBy("trade_date")
        .pivot("symbol", list(by_symbol))
        .agg(F.first("price"))
    )
    return wide.select(
        F.col("trade_date").alias(date_column),
        *[column(i.symbol).cast("double").alias(i.series) for i in report],
    )


def unpivot_long(wide: DataFrame, series: Sequence[str], date_column: str = "trade_date") -> DataFrame:
    """Back to long form ``(trade_date, series, price)``; NULL prices are kept."""
    return wide.unpivot(
        [F.col(date_column).alias("trade_date")], [column(s) for s in series], "series", "price"
    )


def count_records(calendar: DataFrame) -> DataFrame:
    """Calendar dates per year."""
    return calendar.groupBy(F.year("trade_date").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))
