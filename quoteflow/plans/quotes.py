"""Jobs over the landed daily bars: current quotes, checks, filters and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.labels import percent_label as label_of
from quoteflow.operators import markets as M
from quoteflow.operators import quotes as Q
from quoteflow.operators.approx import return_percentiles
from quoteflow.operators import returns as RT
from quoteflow.plans.common import DEFAULT_PERIOD, report_list
from quoteflow.session import new_work_dir
from quoteflow.sources import periods, records, tables


def scan_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current quote per symbol and trading day, read with the declared schema."""
    current = Q.current_quotes(tables.read_daily_quotes(spark, tables_dir))
    return current.select("symbol", "trade_date", "price", "fetched_at")


def select_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar projected onto the adjusted close."""
    return Q.select_price(tables.read_daily_quotes(spark, tables_dir)).select(
        "symbol", "trade_date", "fetched_at", "price"
    )


def quote_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars downloaded more than once, with the first and latest adjusted close."""
    return Q.quote_revisions(tables.read_daily_quotes(spark, tables_dir))


def quote_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol validation counts of the landed bars."""
    return Q.quote_quality(tables.read_daily_quotes(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def quote_gaps_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and year, the holidays and the dates with missing downloads."""
    return Q.quote_gaps_by_exchange(tables.read_daily_quotes(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def quarantine_quotes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split current quotes into clean and quarantined tables; return the quarantine.

    Both tables are written in one pass, as the ``status=clean`` and
    ``status=quarantine`` partitions of ``out_dir``.
    """
    out_dir = out_dir or new_work_dir(spark, "checked-quotes")
    current = Q.current_quotes(tables.read_daily_quotes(spark, tables_dir))
    checked = Q.classify_quotes(current, tables.read_instruments(spark, tables_dir)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = records.read_parquet(spark, out_dir, checked.schema)
    return written.where("status = 'quarantine'").select("symbol", "trade_date", "reason")


def filter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes of the instruments that reports list."""
    report = report_list(spark, tables_dir)
    quotes = Q.filter_symbols(tables.read_daily_quotes(spark, tables_dir), [i.symbol for i in report])
    return Q.current_quotes(quotes).select("symbol", "trade_date", "price")


def filter_dates(spark: SparkSession, tables_dir: str, period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """Current quotes of every symbol inside one half-open period."""
    quotes = Q.filter_dates(tables.read_daily_quotes(spark, tables_dir), *period)
    return Q.current_quotes(quotes).select("symbol", "trade_date", "price")


def rename_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes of report instruments with their series and display names."""
    report = report_list(spark, tables_dir)
    quotes = Q.filter_symbols(tables.read_daily_quotes(spark, tables_dir), [i.symbol for i in report])
    return Q.rename_series(Q.current_quotes(quotes), tables.read_instruments(spark, tables_dir))


def previous_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's current quotes with the price on its previous trading date."""
    current = Q.current_quotes(tables.read_daily_quotes(spark, tables_dir))
    return RT.previous_price(current.select("symbol", "trade_date", "price"))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's daily percent returns over its own dates, missing prices as 0."""
    return RT.daily_returns(Q.current_quotes(tables.read_daily_quotes(spark, tables_dir)))


def latest_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's last date and the return on it, even when NULL."""
    latest = RT.latest_return(daily_returns(spark, tables_dir))
    return latest.select("symbol", "last_date", "return_pct", "return_label")


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily return rendered as the report's percent text."""
    return daily_returns(spark, tables_dir).select(
        "symbol", "trade_date", label_of(F.col("return_pct")).alias("return_label")
    )


def approx_return_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each symbol's daily returns."""
    return return_percentiles(daily_returns(spark, tables_dir))


def _sound_prices(spark: SparkSession, tables_dir: str, instruments: DataFrame) -> DataFrame:
    return M.sound_prices(Q.current_quotes(tables.read_daily_quotes(spark, tables_dir)), instruments)


def home_currency_returns(spark: SparkSession, tables_dir: str, currency: str = "USD", rate_symbol: str = "NVL=X") -> DataFrame:
    """What instruments quoted in ``currency`` earned at home, at the exchange rate ``rate_symbol``."""
    instruments = tables.read_instruments(spark, tables_dir)
    quotes = Q.filter_symbols(tables.read_daily_quotes(spark, tables_dir), [rate_symbol])
    rates = M.sound_prices(Q.current_quotes(quotes), instruments)
    return M.home_currency_returns(_sound_prices(spark, tables_dir, instruments.where(F.col("currency") == currency)), rates)


def market_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly every instrument's daily returns move with each report instrument's."""
    report = [i.symbol for i in report_list(spark, tables_dir)]
    return M.market_sensitivity(_sound_prices(spark, tables_dir, tables.read_instruments(spark, tables_dir)), report)


def exchange_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily share index of every exchange, built from its own companies' returns."""
    instruments = tables.read_instruments(spark, tables_dir)
    indices = M.exchange_indices(_sound_prices(spark, tables_dir, instruments), instruments)
    return indices.select("exchange", "trade_date", "n_members", "return_pct", "n_up", "n_down", "index_level")


def six_month_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exchange's instruments ranked by their last six months, at the end of each month."""
    instruments = tables.read_instruments(spark, tables_dir)
    return M.period_ranking(_sound_prices(spark, tables_dir, instruments), instruments, months=6)


def mixed_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring quotes between which the return is false, as their adjustments don't fit together."""
    return Q.mixed_adjustments(tables.read_daily_quotes(spark, tables_dir))


def download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date ranges to download again for each instrument."""
    return M.download_plan(Q.current_quotes(tables.read_daily_quotes(spark, tables_dir)), tables.read_instruments(spark, tables_dir))


def quote_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the landed bars into the lasting quote table at ``store_dir``, and return the whole table."""
    store_dir = store_dir or new_work_dir(spark, "quote-store")
    periods.merge_downloads(spark, tables.read_daily_quotes(spark, tables_dir), store_dir)
    return periods.read_quotes(spark, store_dir)
