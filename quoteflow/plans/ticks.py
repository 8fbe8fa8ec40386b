"""Jobs over the intraday trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.labels import percent_label
from quoteflow.operators import approx
from quoteflow.operators import ticks as TK
from quoteflow.operators.quotes import filter_symbols
from quoteflow.plans.common import build_returns_panel, report_list
from quoteflow.session import new_work_dir
from quoteflow.sources import records, tables


def dedupe_ticks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed without redelivered copies; return the written table."""
    out_dir = out_dir or new_work_dir(spark, "trades")
    deduped = TK.dedupe_ticks(tables.read_ticks(spark, tables_dir))
    records.write_parquet(deduped.select(*TK.TRADE_COLUMNS), out_dir)
    return records.read_parquet(spark, out_dir)


def tick_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One closing price per symbol and day from the trades."""
    return TK.daily_closes(tables.read_ticks(spark, tables_dir))


def tick_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLC, volume and trade count per symbol from the trades."""
    return TK.daily_bars(tables.read_ticks(spark, tables_dir))


def tick_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percent returns of closes derived from trades."""
    return TK.close_returns(TK.daily_closes(tables.read_ticks(spark, tables_dir)))


def tick_latest_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest return and record count per report instrument, from trade-derived closes."""
    report = report_list(spark, tables_dir)
    trades = filter_symbols(tables.read_ticks(spark, tables_dir), [i.symbol for i in report])
    closes = TK.daily_closes(trades).select("symbol", "trade_date", F.col("close").alias("price"))
    panel = build_returns_panel(closes, report)
    return (
        panel.returns.groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max_by("return_pct", "trade_date").alias("return_pct"),
        )
        .withColumn("return_label", percent_label(F.col("return_pct")))
    )


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct traded symbols per day."""
    return approx.active_symbols_by_day(tables.read_ticks(spark, tables_dir))
