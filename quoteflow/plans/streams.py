"""Stream jobs over the landed tables: each reads its table as a stream in file
order, processes everything available, and returns its output table.

``state_dir`` holds a job's output and checkpoint. Run a job again with the same folder
and it takes up only what has landed since; without one, each run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators import reports as R
from quoteflow.plans.common import returns_panel
from quoteflow.session import new_work_dir
from quoteflow.sources import tables
from quoteflow.streaming import quotes as SQ
from quoteflow.streaming import requests as SR
from quoteflow.streaming import returns as SRT
from quoteflow.streaming import ticks as ST
from quoteflow.streaming.runner import run_until_caught_up


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or new_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _follow_ticks(spark: SparkSession, tables_dir: str, name: str, start, state_dir: str | None) -> str:
    out, checkpoint = _dirs(spark, name, state_dir)
    feed = tables.read_stream(spark, tables.table_path(tables_dir, "ticks"), "ticks")
    run_until_caught_up(start(feed, out, checkpoint))
    return out


def stream_dedupe_ticks(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each trade of the live feed passed on once, with its earliest delivery in the first file that holds it.

    All waiting files are taken together. Their order decides, so a later one can't change what an earlier one brought.
    """

    def start(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
        return ST.start_trade_log(tables.with_file_order(feed), out, checkpoint)

    return ST.read_trades(spark, _follow_ticks(spark, tables_dir, "stream-trades", start, state_dir))


def stream_tick_closes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily closes kept current from the live feed, late trades included."""
    return ST.read_closes(spark, _follow_ticks(spark, tables_dir, "stream-closes", ST.start_closes, state_dir))


def stream_tick_bars(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily OHLC bars kept current from the live feed, late trades included."""
    return ST.read_bars(spark, _follow_ticks(spark, tables_dir, "stream-bars", ST.start_bars, state_dir))


def stream_latest_prices(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every symbol's latest traded price, kept current from the live feed."""
    return ST.read_latest(spark, _follow_ticks(spark, tables_dir, "stream-latest", ST.start_latest, state_dir))


def stream_quote_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Arriving bar downloads merged into the current-quote table."""
    out, ck = _dirs(spark, "stream-quotes", state_dir)
    downloads = tables.read_stream(spark, tables.table_path(tables_dir, "daily_quotes"), "daily_quotes")
    run_until_caught_up(SQ.start_quote_upsert(downloads, out, ck))
    return SQ.read_current_quotes(spark, out)


def stream_daily_returns(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every symbol's daily returns, kept current from arriving bar downloads."""
    out, ck = _dirs(spark, "stream-returns", state_dir)
    downloads = tables.read_stream(spark, tables.table_path(tables_dir, "daily_quotes"), "daily_quotes")
    run_until_caught_up(SRT.start_returns(downloads, out, ck))
    return SRT.read_returns(spark, out)


def _answer_stream(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None, messages: bool = False) -> str:
    out, ck = _dirs(spark, name, state_dir)
    rp = returns_panel(spark, tables_dir)
    panel = R.prepare_report_panel(rp.returns, keep_cells=True)
    requests = tables.read_stream(spark, tables.table_path(tables_dir, "report_requests"), "report_requests")
    run_until_caught_up(SR.start_request_answers(requests, panel, out, ck, messages=messages))
    return out


def stream_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Report figures for requests as they arrive; rejects go to a side output."""
    return SR.read_summaries(spark, _answer_stream(spark, tables_dir, "stream-reports", state_dir))


def stream_request_rejects(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rejected requests from the live request stream, with the reason."""
    return SR.read_rejects(spark, _answer_stream(spark, tables_dir, "stream-rejects", state_dir))


def stream_market_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Addressed report messages for requests as they arrive; rejects go to a side output."""
    out = _answer_stream(spark, tables_dir, "stream-messages", state_dir, messages=True)
    return SR.read_messages(spark, out).select("request_id", "recipient", "subject", "body")
