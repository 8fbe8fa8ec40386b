"""Jobs over the aligned report panel: alignment, gap policies, wide form, CSV
exchange, returns, charts and record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import column
from quoteflow.operators import panel as P
from quoteflow.operators import returns as RT
from quoteflow.plans.common import DEFAULT_PERIOD, report_current_quotes, report_list, returns_panel, symbol_of_series
from quoteflow.schemas import CHART
from quoteflow.session import new_work_dir
from quoteflow.sources import csv_panel, records


def _aligned(spark: SparkSession, tables_dir: str, period=None):
    report = report_list(spark, tables_dir)
    current = report_current_quotes(spark, tables_dir, report, period)
    return report, current, P.align_calendar(current, report)


def align_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report instruments on the union of their quote dates; NULL where no price."""
    return _aligned(spark, tables_dir)[2].select("symbol", "trade_date", "price")


def gap_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the aligned panel without a price, with the reason."""
    return P.gap_cells(_aligned(spark, tables_dir)[2])


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned panel with every missing price set to 0."""
    return P.fill_missing(_aligned(spark, tables_dir)[2]).select("symbol", "trade_date", "price")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned panel restricted to dates on which every instrument has a price."""
    report, _, aligned = _aligned(spark, tables_dir)
    return P.drop_incomplete(aligned, len(report)).select("symbol", "trade_date", "price")


def pivot_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar date, one price column per series (NULL where missing)."""
    report, _, aligned = _aligned(spark, tables_dir)
    return P.pivot_wide(aligned, report)


def zero_filled_wide(spark: SparkSession, tables_dir: str, period=None) -> tuple[list, DataFrame]:
    """The report instruments and their zero-filled wide panel (``Date`` and one column per series)."""
    report, _, aligned = _aligned(spark, tables_dir, period)
    return report, P.pivot_wide(P.fill_missing(aligned), report, date_column=csv_panel.DATE_COLUMN)


def write_panel_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the zero-filled wide panel (whole history) as CSV; return it read back."""
    out_dir = out_dir or new_work_dir(spark, "panel-csv")
    report, wide = zero_filled_wide(spark, tables_dir)
    csv_panel.write_panel_csv(wide, out_dir)
    return csv_panel.read_panel_csv(spark, out_dir, csv_panel.panel_schema([i.series for i in report]))


def ingest_market_panel(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period: tuple[str, str] = DEFAULT_PERIOD
) -> DataFrame:
    """The ingest step: the zero-filled wide panel of one period, written as CSV.

    Returns the written folder read back with its declared schema.
    """
    out_dir = out_dir or new_work_dir(spark, "market-panel")
    report, wide = zero_filled_wide(spark, tables_dir, period)
    csv_panel.write_panel_csv(wide, out_dir)
    back = csv_panel.read_panel_csv(spark, out_dir, csv_panel.panel_schema([i.series for i in report]))
    return back.withColumnRenamed(csv_panel.DATE_COLUMN, "trade_date")


def select_series(spark: SparkSession, tables_dir: str, series: str = "TQX500") -> DataFrame:
    """One series' daily returns on the shared, zero-filled calendar."""
    rp = returns_panel(spark, tables_dir)
    symbol = symbol_of_series(rp.report, series)
    return rp.returns.where(F.col("symbol") == symbol).select("trade_date", "return_pct")


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned records (calendar dates) per year over the whole history."""
    report = report_list(spark, tables_dir)
    return P.count_records(P.calendar_dates(report_current_quotes(spark, tables_dir, report)))


def aligned_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns of the report instruments on the shared zero-filled calendar."""
    return returns_panel(spark, tables_dir).returns.select("symbol", "trade_date", "price", "return_pct")


def drop_policy_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns of the report instruments over dates where all have a price."""
    return returns_panel(spark, tables_dir, policy="drop").returns.select("symbol", "trade_date", "price", "return_pct")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report instrument's full chart: date-ordered returns with its series as title."""
    return RT.chart_series(returns_panel(spark, tables_dir).returns).select("symbol", "title", "points")


def write_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each chart as one JSON record, NULL returns explicit; return it read back."""
    out_dir = out_dir or new_work_dir(spark, "charts")
    records.write_json(chart_series(spark, tables_dir), out_dir)
    return records.read_json(spark, out_dir, CHART)


def analyze_market_panel(
    spark: SparkSession, csv_dir: str, charts_dir: str | None = None, count_dir: str | None = None
) -> DataFrame:
    """The analysis step over a written panel folder.

    Reads the CSV with its header and inferred types (a missing folder fails the
    run), computes each series' daily returns against the previous row in date
    order, writes one chart record per series and the number of records (``n_rows``),
    and returns the wide table of returns, one row per panel row.
    """
    charts_dir = charts_dir or new_work_dir(spark, "panel-charts")
    wide = csv_panel.read_panel_csv(spark, csv_dir)
    records.write_json(wide.agg(F.count("*").alias("n_rows")), count_dir or new_work_dir(spark, "panel-count"))
    series = [c for c in wide.columns if c != csv_panel.DATE_COLUMN]
    long = csv_panel.to_long(wide).withColumnRenamed("series", "symbol")
    returns = RT.with_returns(long).withColumn("series", F.col("symbol"))
    records.write_json(RT.chart_series(returns), charts_dir)
    back = returns.groupBy("trade_date").pivot("symbol", series).agg(F.first("return_pct"))
    return back.select("trade_date", *[column(s).cast("double").alias(s) for s in series])


def read_panel_long(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a panel folder with its header and inferred types, in long form.

    A folder that does not exist fails the job.
    """
    return csv_panel.to_long(csv_panel.read_panel_csv(spark, csv_dir))
