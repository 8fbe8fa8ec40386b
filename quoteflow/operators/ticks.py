"""Intraday trades: one row per trade id, and daily figures from the trades.

Rows of the feed with the same id, symbol, time, price and size are copies of one
trade, even if a delivery lacks its venue. Figures that count or sum take each trade once; a last price is the same however
often its trade is repeated, so closes and latest prices read the feed as it is. Trades
are ordered by ``(ts, tick_id)``, never by arrival; the trade date is the calendar date
of ``ts`` with no time-zone shift. ``dedupe_ticks`` keeps one whole row per ``tick_id``.

The per-day figures are built as *partials* that merge associatively (min/max by an
ordering key, sums). A batch job merges them once; a stream writes the partials of each
micro-batch and merges on read. They reduce on every map task before the shuffle, so a
symbol holding a third of the feed does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.returns import with_returns

TRADE_VALUES = ["symbol", "ts", "price", "size", "venue", "cond"]
TRADE_COLUMNS = ["tick_id", *TRADE_VALUES, "received_at"]
# What tells one trade from another; deliveries of a trade may differ in the rest.
TRADE_IDENTITY = ["tick_id", "symbol", "ts", "price", "size"]


def _earliest_delivery():
    return F.min(F.struct("received_at", *TRADE_VALUES)).alias("_first")


def _unpack_first(df: DataFrame) -> DataFrame:
    values = [F.col(f"_first.{c}").alias(c) for c in TRADE_VALUES]
    return df.select("tick_id", *values, F.col("_first.received_at").alias("received_at"))


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id``: the earliest received, then the smallest by its values."""
    return _unpack_first(ticks.repartition("tick_id").groupBy("tick_id").agg(_earliest_delivery()))


def first_landed(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id``, chosen as ``dedupe_ticks`` does from the first file that holds it.

    ``landed`` orders the files. Without this column, all rows count as one file.
    """
    order = [c for c in ("landed",) if c in ticks.columns]
    first = F.min(F.struct(*order, "received_at", *TRADE_VALUES)).alias("_first")
    return _unpack_first(ticks.repartition("tick_id").groupBy("tick_id").agg(first))


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """Each trade with a price once, with what tells it from others, and its ``trade_date`` if there is one.

    A stream keeps the trades it has seen as state. A table is sorted by symbol, date and id
    instead, so that figures by symbol and date need no further sort.
    """
    days = [c for c in ("trade_date",) if c in ticks.columns]
    trades = ticks.where(F.col("price").isNotNull()).select(*TRADE_IDENTITY, *days)
    if ticks.isStreaming:
        return trades.dropDuplicates()
    copies = Window.partitionBy("symbol", *days, "tick_id", "ts", "price", "size").orderBy("ts")
    return trades.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def priced(trades: DataFrame) -> DataFrame:
    """Trades with a price, with their ``trade_date``."""
    return trades.where(F.col("price").isNotNull()).withColumn("trade_date", F.to_date("ts"))


def _order():
    return F.struct("ts", "tick_id", "price")


def close_parts(trades: DataFrame) -> DataFrame:
    """Per symbol and day: the last trade's ordering key, price and time."""
    return priced(trades).groupBy("symbol", "trade_date").agg(
        F.max(_order()).alias("close_key"),
        F.max_by("price", _order()).alias("close"),
        F.max("ts").alias("last_ts"),
    )


def merge_close_parts(parts: DataFrame) -> DataFrame:
    """Merge close partials into partials (associative), one per symbol and day."""
    return parts.groupBy("symbol", "trade_date").agg(
        F.max("close_key").alias("close_key"),
        F.max_by("close", "close_key").alias("close"),
        F.max("last_ts").alias("last_ts"),
    )


def bar_parts(trades: DataFrame) -> DataFrame:
    """Per symbol and day of distinct trades: open and close with their ordering keys, high, low, volume."""
    return priced(trades).groupBy("symbol", "trade_date").agg(
        F.min(_order()).alias("open_key"),
        F.min_by("price", _order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(_order()).alias("close_key"),
        F.max_by("price", _order()).alias("close"),
        F.sum("size").alias("volume"),
    )


def merge_bar_parts(parts: DataFrame) -> DataFrame:
    """Merge bar partials into partials (associative), one per symbol and day."""
    return parts.groupBy("symbol", "trade_date").agg(
        F.min("open_key").alias("open_key"),
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close_key").alias("close_key"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").alias("volume"),
    )


def latest_parts(trades: DataFrame) -> DataFrame:
    """Per symbol: the last trade's ordering key, time and price."""
    return priced(trades).groupBy("symbol").agg(
        F.max(_order()).alias("key"), F.max("ts").alias("last_ts"), F.max_by("price", _order()).alias("price")
    )


def merge_latest_parts(parts: DataFrame) -> DataFrame:
    """Merge latest-price partials into partials (associative), one per symbol."""
    return parts.groupBy("symbol").agg(
        F.max("key").alias("key"), F.max("last_ts").alias("last_ts"), F.max_by("price", "key").alias("price")
    )


def trade_counts(trades: DataFrame) -> DataFrame:
    """The number of distinct trade ids per symbol and day."""
    return priced(trades).groupBy("symbol", "trade_date").agg(F.count_distinct("tick_id").alias("n_trades"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Per symbol and day, the price and time of the last trade by ``(ts, tick_id)``."""
    return close_parts(ticks).select("symbol", "trade_date", "close", "last_ts")


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume (NULL when no size) and number of trade ids.

    The trades are shuffled once, in ranges of equal size: most days of a symbol stay whole
    and leave one row each, and a day with very many trades is split by their ids.
    """
    ranges = priced(ticks).repartitionByRange("symbol", "trade_date", "tick_id")
    trades = distinct_trades(ranges)
    return trades.groupBy("symbol", "trade_date").agg(
        F.min_by("price", _order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", _order()).alias("close"),
        F.sum("size").alias("volume"),
        F.count_distinct("tick_id").alias("n_trades"),
    )


def close_returns(closes: DataFrame) -> DataFrame:
    """Daily percent returns of each symbol's closes, against its previous close."""
    return with_returns(closes, value="close").select("symbol", "trade_date", "close", "return_pct")
