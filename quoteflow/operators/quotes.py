"""Operators over landed daily bars: price selection, current quotes and checks.

A bar may be downloaded several times. Rows equal in ``(symbol, trade_date,
fetched_at)`` are copies of one download; a later ``fetched_at`` is a revision. The
*current* quote of a ``(symbol, trade_date)`` is the row with the latest
``fetched_at``. Prices stored as NaN are treated as missing (NULL).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def missing_as_null(price: Column) -> Column:
    """NaN becomes NULL; NULL, zero and negative values are kept as they are."""
    return F.nanvl(price, F.lit(None).cast("double"))


def select_price(quotes: DataFrame, field: str = "adj_close") -> DataFrame:
    """Project raw bars onto one price field, keeping every landed row."""
    return quotes.select(
        "symbol", "trade_date", "fetched_at", missing_as_null(F.col(field)).alias("price")
    )


def current_quotes(quotes: DataFrame, field: str = "adj_close") -> DataFrame:
    """One row per ``(symbol, trade_date)``: the price and time of the latest download.

    One hash aggregation keyed by ``(symbol, trade_date)`` with map-side partial
    aggregation; ``max_by`` keeps a NULL price when the latest download has one.
    Filters on ``symbol`` or ``trade_date`` applied before this reach the scan.
    """
    return quotes.groupBy("symbol", "trade_date").agg(
        missing_as_null(F.max_by(F.col(field), F.col("fetched_at"))).alias("price"),
        F.max("fetched_at").alias("fetched_at"),
    )


def filter_dates(quotes: DataFrame, start, end, column: str = "trade_date") -> DataFrame:
    """Keep ``start <= date < end``; the end is exclusive."""
    d = F.col(column)
    return quotes.where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))


def filter_symbols(quotes: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Keep the listed symbols, compared exactly; the list becomes a pushed-down IN filter."""
    return quotes.where(F.col("symbol").isin(list(symbols)))


def quote_revisions(quotes: DataFrame) -> DataFrame:
    """Bars downloaded at two or more distinct times, with the first and latest price.

    Copies of one download count once, so versions are distinct ``fetched_at``.
    """
    price = missing_as_null(F.col("adj_close"))
    return (
        quotes.groupBy("symbol", "trade_date")
        .agg(
            F.count_distinct("fetched_at").alias("n_versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min_by(price, F.col("fetched_at")).alias("first_price"),
            F.max_by(price, F.col("fetched_at")).alias("last_price"),
        )
        .where(F.col("n_versions") >= 2)
    )


def mixed_adjustments(quotes: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Neighbouring quotes whose adjusted closes come from downloads that don't fit together.

    Adjusting takes later dividends off earlier prices, so within one download the adjusted
    share of the close never falls from one date to the next. Where it falls by more than
    ``tolerance``, the return between the two dates is false by ``distortion_pct``. Quotes
    without a close and an adjusted close above 0 are passed over.
    """
    close, adjusted = missing_as_null(F.col("close")), missing_as_null(F.col("adj_close"))
    current = quotes.groupBy("symbol", "trade_date").agg(
        F.max_by(F.when((close > 0) & (adjusted > 0), adjusted / close), "fetched_at").alias("factor"),
        F.max("fetched_at").alias("fetched_at"),
    )
    earlier = F.lag(F.struct("trade_date", "fetched_at", "factor")).over(Window.partitionBy("symbol").orderBy("trade_date"))
    pairs = current.where("factor IS NOT NULL").withColumn("earlier", earlier)
    return pairs.where(F.col("factor") < (1 - tolerance) * F.col("earlier.factor")).select(
        "symbol",
        "trade_date",
        F.col("earlier.trade_date").alias("previous_date"),
        "fetched_at",
        F.col("earlier.fetched_at").alias("previous_fetched_at"),
        ((F.col("factor") / F.col("earlier.factor") - 1) * 100).alias("distortion_pct"),
    )


def quote_quality(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per symbol: row, date, repeat and revision counts, missing and non-positive
    current prices, date range, and whether the symbol is a known instrument.

    Three aggregations, each on a smaller input: downloads, then bars, then symbols.
    """
    downloads = quotes.groupBy("symbol", "trade_date", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(missing_as_null(F.col("adj_close"))).alias("price"),
    )
    bars = downloads.groupBy("symbol", "trade_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("price", "fetched_at").alias("price"),
    )
    per_symbol = bars.groupBy("symbol").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        (F.sum("rows") - F.sum("versions")).alias("n_repeats"),
        F.count_if(F.col("versions") >= 2).alias("n_revised_dates"),
        F.count_if(F.col("price").isNull()).alias("n_missing"),
        F.count_if(F.col("price") <= 0).alias("n_nonpositive"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    known = instruments.select("symbol", F.lit(True).alias("known"))
    return per_symbol.join(known, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "n_rows",
        "n_dates",
        "n_repeats",
        "n_revised_dates",
        "n_missing",
        "n_nonpositive",
        "first_date",
        "last_date",
    )


def classify_quotes(current: DataFrame, instruments: DataFrame) -> DataFrame:
    """Give each current quote a ``reason`` (NULL when it passes every check).

    Checks in order: unknown symbol, missing price, price not above zero. The
    instrument list is unique by symbol, so the lookup join adds no rows.
    """
    known = instruments.select("symbol", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(F.col("price") <= 0, F.lit("nonpositive_price"))
    )
    return current.join(known, "symbol", "left").withColumn("reason", reason).drop("_known")


def quarantine_quotes(current: DataFrame, instruments: DataFrame) -> DataFrame:
    """The current quotes that fail a check, with the reason."""
    return classify_quotes(current, instruments).where(F.col("reason").isNotNull()).select(
        "symbol", "trade_date", "reason"
    )


@dataclass(frozen=True)
class ReportInstrument:
    """One instrument of the report: its symbol, series (column) name, display name and place."""

    symbol: str
    series: str
    display_name: str
    position: int


def report_instruments(instruments: DataFrame) -> DataFrame:
    """Instruments that reports list: those with a position."""
    return instruments.where(F.col("position").isNotNull()).select(
        "symbol", "series", "display_name", "position"
    )


def collect_report_instruments(instruments: DataFrame) -> list[ReportInstrument]:
    """The report's instrument list in report order (position, then symbol).

    Every report names each of its instruments, so the list is as short as a report.
    Its symbols become a filter that reaches the Parquet scan.
    """
    rows = report_instruments(instruments).orderBy("position", "symbol").collect()
    return [ReportInstrument(r.symbol, r.series, r.display_name, r.position) for r in rows]


def rename_series(current: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach series and display name to the quotes of report instruments, by symbol."""
    names = report_instruments(instruments).select("symbol", "series", "display_name")
    return current.join(names, "symbol", "inner").select(
        "symbol", "series", "display_name", "trade_date", "price"
    )


def quote_gaps_by_exchange(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per exchange and year, the weekdays on which none or only some of its listed instruments have a quote.

    ``closed_dates`` have no quote at all (holidays), ``incomplete_dates`` lack some
    (missed downloads); ``n_missing`` counts the instruments that lack a quote on the
    latter. Any landed row counts as a quote. Listings have open ends where NULL. How many
    instruments are listed on a day is a running sum of listings and delistings, so no
    instrument is expanded into its days.
    """
    listed = instruments.select("symbol", "exchange", "listed_on", "delisted_on").distinct()
    first, last = (F.lit(d).cast("date") for d in quotes.agg(F.min("trade_date"), F.max("trade_date")).first())
    begin, end = F.greatest("listed_on", first), F.least("delisted_on", last)
    none = F.lit(0).alias("quoted")
    changes = listed.where((begin <= end) & first.isNotNull()).select("exchange", F.inline(F.array(
        F.struct(begin.alias("day"), F.lit(1).alias("listed")),
        F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("listed")),
    )), none)
    days = listed.select("exchange").distinct().select("exchange", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("listed"), none)
    held = (
        quotes.select("symbol", F.col("trade_date").alias("day")).distinct().join(listed, "symbol")
        .where(F.coalesce(F.col("day") >= F.col("listed_on"), F.lit(True)) & F.coalesce(F.col("day") <= F.col("delisted_on"), F.lit(True)))
        .select("exchange", "day", F.lit(0).alias("listed"), F.lit(1).alias("quoted"))
    )
    daily = changes.unionByName(days).unionByName(held).groupBy("exchange", "day").agg(F.sum("listed").alias("listed"), F.sum("quoted").alias("quoted"))
    running = daily.withColumn("listed", F.sum("listed").over(Window.partitionBy("exchange").orderBy("day")))
    open_days = running.where((F.weekday("day") < 5) & (F.col("listed") > 0))
    incomplete = (F.col("quoted") > 0) & (F.col("quoted") < F.col("listed"))
    return open_days.groupBy("exchange", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.array_sort(F.collect_list(F.when(F.col("quoted") == 0, F.col("day")))).alias("closed_dates"),
        F.array_sort(F.collect_list(F.when(incomplete, F.col("day")))).alias("incomplete_dates"),
        F.coalesce(F.sum(F.when(incomplete, F.col("listed") - F.col("quoted"))), F.lit(0)).alias("n_missing"),
    )
