"""Performance over a request's whole period, from summaries of blocks of dates.

A summary holds what is needed to join it to the one after it: first and last price, the
highest so far, the deepest fall and the moments of the returns. The calendar is summarised
once in aligned blocks of 1, 2, 4, ... dates. Any period is a chain of a few such blocks (at
most two of each length), so a request of ten years needs about a dozen small rows, not one
for each of its dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.returns import percent_change
from quoteflow.session import broadcast_within, materialize


def _moments(n: Column, mean: Column, squares: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"))


def _pool(a: Column, b: Column) -> Column:
    """The count, mean and squared deviations of two sets of returns together."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    share = F.coalesce(F.try_divide(b["n"], n), F.lit(0.0))
    return _moments(n, a["mean"] + apart * share, a["squares"] + b["squares"] + apart * apart * a["n"] * share)


def _of_one_date(cell: Column, date: Column) -> Column:
    price, none = cell["price"], F.lit(0.0)
    known = cell["return_pct"].isNotNull()
    return F.struct(
        cell["symbol"].alias("symbol"), date.alias("first_date"), date.alias("last_date"), price.alias("first"), price.alias("last"),
        _moments(known.cast("double"), F.coalesce(cell["return_pct"], none), none).alias("entry"), _moments(none, none, none).alias("inner"),
        price.alias("high"), F.when(price >= 0, price).alias("low"), F.when(price > 0, F.lit(1.0)).alias("least"),
        F.filter(F.array(F.struct(price.alias("price"), price.alias("high"))), lambda x: x["price"] < 0).alias("negative"),
    )


def _join(a: Column, b: Column) -> Column:
    """The summary of two neighbouring blocks.

    ``entry`` is the return on a block's first date, which counts only if an earlier block
    stands before it. ``least`` is the smallest ratio of a price to the highest so far. A
    higher price before a block can only lower its ratios, so its lowest price tells them;
    negative prices, which it would raise, are kept one by one.
    """
    before = F.when(a["high"] > 0, a["high"])
    return F.struct(
        a["symbol"].alias("symbol"), a["first_date"].alias("first_date"), b["last_date"].alias("last_date"), a["first"].alias("first"), b["last"].alias("last"),
        a["entry"].alias("entry"), _pool(_pool(a["inner"], b["entry"]), b["inner"]).alias("inner"),
        F.greatest(a["high"], b["high"]).alias("high"), F.least(a["low"], b["low"]).alias("low"), F.least(a["least"], b["least"], b["low"] / before).alias("least"),
        F.concat(a["negative"], F.transform(b["negative"], lambda x: F.struct(x["price"].alias("price"), F.greatest(x["high"], a["high"]).alias("high")))).alias("negative"),
    )


def _chain(parts: Column) -> Column:
    """The summaries of consecutive blocks as one, for each instrument."""
    cells = F.transform(F.array_sort(parts), lambda x: x["cells"])
    return F.aggregate(F.slice(cells, F.lit(2), F.size(cells)), cells[0], lambda a, b: F.zip_with(a, b, _join))


def block_summaries(by_day: DataFrame, levels: int) -> DataFrame:
    """``level, block, cells``: the summaries of the dates ``[block << level, (block + 1) << level)``, one for each instrument."""
    days = by_day.select("k", F.transform("cells", lambda c: _of_one_date(c, F.col("trade_date"))).alias("cells"))
    spread = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumn("block", F.expr("shiftright(k, level)"))
    return spread.groupBy("level", "block").agg(F.collect_list(F.struct("k", "cells")).alias("parts")).select("level", "block", _chain(F.col("parts")).alias("cells"))


def _blocks_of_range(levels: int) -> Column:
    """The aligned blocks that make up the ordinals ``[c_start, c_end)``, with their first one."""

    def at(level: int) -> Column:
        first, last = F.shiftright(F.col("c_start") + ((1 << level) - 1), level), F.shiftright("c_end", level)

        def block(number: Column) -> Column:
            return F.struct(F.shiftleft(number, level).alias("start"), F.lit(level).alias("level"), number.alias("block"))

        return F.array(F.when((first < last) & (first % 2 == 1), block(first)), F.when((first < last) & (last % 2 == 1), block(last - 1)))

    return F.array_compact(reduce(F.concat, map(at, range(levels + 1))))


def period_performance(ranged: DataFrame, by_day: DataFrame) -> DataFrame:
    """Per accepted request and report instrument: total return, volatility and deepest fall over the period.

    ``ranged`` has the requests with their ordinals, ``by_day`` each date's cells; every
    instrument has a price on every date. The total return is NULL if the first price is 0,
    the volatility (sample standard deviation of the daily returns) with fewer than two returns.
    """
    n_days, cells = by_day.agg(F.coalesce(F.max("k") + 1, F.lit(0)), F.coalesce(F.sum(F.size("cells")), F.lit(0))).first()
    levels = max(0, (n_days - 1).bit_length())
    blocks = broadcast_within(materialize(block_summaries(by_day, levels)), cells * (levels + 1))
    accepted = ranged.where(F.col("reason").isNull()).select("request_id", "n_rows", F.inline(_blocks_of_range(levels)))
    whole = accepted.join(blocks, ["level", "block"]).groupBy("request_id", "n_rows").agg(F.collect_list(F.struct("start", "cells")).alias("parts"))
    rows = whole.select("request_id", "n_rows", F.inline(_chain(F.col("parts"))))
    deepest = F.array_min(F.transform(F.filter("negative", lambda x: x["high"] > 0), lambda x: x["price"] / x["high"]))
    spread = F.when(F.col("inner.n") >= 2, F.sqrt(F.col("inner.squares") / (F.col("inner.n") - 1)))
    return rows.select(
        "request_id", "symbol", "first_date", "last_date", "n_rows", percent_change(F.col("last"), F.col("first")).alias("total_return_pct"),
        spread.alias("volatility_pct"), ((F.least("least", deepest) - 1) * 100).alias("max_drawdown_pct"),
    )
