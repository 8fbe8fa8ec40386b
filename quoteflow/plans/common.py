"""Inputs shared by the jobs: the report's instruments and its returns panel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import panel as P
from quoteflow.operators.quotes import ReportInstrument, collect_report_instruments, filter_dates
from quoteflow.operators.returns import with_returns
from quoteflow.sources import tables

# The period the single-period jobs report on: the first half of 2024, end exclusive.
DEFAULT_PERIOD = ("2024-01-01", "2024-07-01")


@dataclass
class ReturnsPanel:
    """Aligned report prices with returns and calendar ordinals.

    ``returns``: one row per instrument and calendar date with ``symbol, series,
    display_name, position, trade_date, k, price, has_quote, return_pct``, where
    ``k`` is the date's 0-based rank in the calendar.
    """

    report: list[ReportInstrument]
    returns: DataFrame


def report_list(spark: SparkSession, tables_dir: str) -> list[ReportInstrument]:
    """The report's instruments, in report order."""
    return collect_report_instruments(tables.read_instruments(spark, tables_dir))


def report_current_quotes(
    spark: SparkSession, tables_dir: str, report: list[ReportInstrument], period: tuple[str, str] | None = None
) -> DataFrame:
    """Current quotes of the report instruments; symbol and period filters reach the scan."""
    quotes = tables.read_daily_quotes(spark, tables_dir)
    if period:
        quotes = filter_dates(quotes, *period)
    return P.report_quotes(quotes, report)


def build_returns_panel(current: DataFrame, report: list[ReportInstrument], policy: str = "zero") -> ReturnsPanel:
    """Align, apply the gap policy (``zero`` fills, ``drop`` removes dates), add returns."""
    aligned = P.align_calendar(current, report)
    if policy == "zero":
        grid = P.fill_missing(aligned)
    elif policy == "drop":
        grid = P.drop_incomplete(aligned, len(report))
    else:
        raise ValueError(f"unknown gap policy {policy!r}; use 'zero' or 'drop'")
    return ReturnsPanel(report, with_returns(grid, ordinal="k"))


def returns_panel(
    spark: SparkSession, tables_dir: str, policy: str = "zero", period: tuple[str, str] | None = None
) -> ReturnsPanel:
    """The report instruments' returns panel, optionally for one period only."""
    report = report_list(spark, tables_dir)
    return build_returns_panel(report_current_quotes(spark, tables_dir, report, period), report, policy)


def symbol_of_series(report: list[ReportInstrument], series: str) -> str:
    """The symbol whose series name is ``series``."""
    for i in report:
        if i.series == series:
            return i.symbol
    raise ValueError(f"no report instrument has series {series!r}")
