"""Trade-feed streams: the trade log, and daily figures kept current from the feed.

Each stream writes every micro-batch into its own ``batch_id=<n>`` folder, so a replayed
micro-batch rewrites its folder, and merging all folders on read gives exact figures:
late trades still revise their day. No watermark drops them.

- The trade log passes each ``tick_id`` on once. It keeps no state: each micro-batch looks
  its ids up in the log written before it.
- Closes and latest prices keep no state: a repeated trade does not change them.
- Bars take each trade once. Their state has one key per trade with a price. The trades
  are kept beside the partial bars, since only they tell how many ids a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators import ticks as TK
from quoteflow.streaming import sinks
from quoteflow.streaming.runner import start_foreach_batch

_KEY = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("tick_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("cond", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CLOSE_PARTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close_key", _KEY),
        T.StructField("close", T.DoubleType()),
        T.StructField("last_ts", T.TimestampNTZType()),
    ]
)
BAR_PARTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_key", _KEY),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close_key", _KEY),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
LATEST_PARTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("key", _KEY),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
    ]
)

BAR_TRADES = T.StructType([f for f in TRADE_SCHEMA if f.name in TK.TRADE_IDENTITY])


def start_trade_log(ticks: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Keep the trade log under ``out_dir/trades``: each ``tick_id`` once, from the first file that holds it.

    A micro-batch may hold many files if ``ticks`` has their order (``tables.with_file_order``).
    """

    def handle(rows: DataFrame, batch_id: int) -> None:
        trades = TK.first_landed(rows)
        if batch_id:
            log = sinks.read_batches(rows.sparkSession, f"{out_dir}/trades", TRADE_SCHEMA)
            trades = trades.join(log.where(F.col(sinks.BATCH_COLUMN) < batch_id).select("tick_id"), "tick_id", "left_anti")
        sinks.write_batch(trades.select(*TK.TRADE_COLUMNS), f"{out_dir}/trades", batch_id)

    return start_foreach_batch(ticks, handle, checkpoint_dir, **trigger)


def start_closes(ticks: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Keep daily closes under ``out_dir/closes``."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        sinks.write_batch(TK.close_parts(rows), f"{out_dir}/closes", batch_id)

    return start_foreach_batch(ticks, handle, checkpoint_dir, output_mode="append", **trigger)


def start_latest(ticks: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Keep every symbol's latest price under ``out_dir/latest``."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        sinks.write_batch(TK.latest_parts(rows), f"{out_dir}/latest", batch_id)

    return start_foreach_batch(ticks, handle, checkpoint_dir, output_mode="append", **trigger)


def start_bars(ticks: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Keep daily bars under ``out_dir/bars`` and their trades under ``out_dir/bar_trades``."""

    def handle(new_trades: DataFrame, batch_id: int) -> None:
        sinks.write_batch(new_trades, f"{out_dir}/bar_trades", batch_id)
        folder = f"{out_dir}/bar_trades/{sinks.BATCH_COLUMN}={batch_id}"
        written = new_trades.sparkSession.read.schema(BAR_TRADES).parquet(folder)
        sinks.write_batch(TK.bar_parts(written), f"{out_dir}/bars", batch_id)

    return start_foreach_batch(TK.distinct_trades(ticks), handle, checkpoint_dir, output_mode="append", **trigger)


def read_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trade log: each trade once."""
    return sinks.read_batches(spark, f"{out_dir}/trades", TRADE_SCHEMA).drop(sinks.BATCH_COLUMN)


def read_closes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily closes merged from the partials of all micro-batches."""
    parts = sinks.read_batches(spark, f"{out_dir}/closes", CLOSE_PARTS)
    return TK.merge_close_parts(parts).select("symbol", "trade_date", "close", "last_ts")


def read_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily bars merged from the partials of all micro-batches."""
    bars = TK.merge_bar_parts(sinks.read_batches(spark, f"{out_dir}/bars", BAR_PARTS))
    counts = TK.trade_counts(sinks.read_batches(spark, f"{out_dir}/bar_trades", BAR_TRADES))
    return bars.join(counts, ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "n_trades"
    )


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest prices merged from the partials of all micro-batches."""
    parts = sinks.read_batches(spark, f"{out_dir}/latest", LATEST_PARTS)
    return TK.merge_latest_parts(parts).select("symbol", "last_ts", "price")


_MERGES = {
    "trades": (TRADE_SCHEMA, lambda rows: rows),
    "closes": (CLOSE_PARTS, TK.merge_close_parts),
    "bars": (BAR_PARTS, TK.merge_bar_parts),
    "bar_trades": (BAR_TRADES, lambda rows: rows),
    "latest": (LATEST_PARTS, TK.merge_latest_parts),
}


def compact_views(spark: SparkSession, out_dir: str) -> dict[str, int | None]:
    """Snapshot each view under ``out_dir`` up to its latest micro-batch (see ``sinks.compact``)."""
    done = {}
    for view, (schema, merge) in _MERGES.items():
        if sinks.path_exists(spark, f"{out_dir}/{view}"):
            done[view] = sinks.compact(spark, f"{out_dir}/{view}", schema, merge)
    return done
