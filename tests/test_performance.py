"""Performance over whole periods, against a walk along each period's prices."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.performance import period_performance

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(45)]


def walk(prices: list[float]) -> tuple:
    returns = [(b / a - 1) * 100 for a, b in zip(prices, prices[1:]) if a]
    falls = [(p / high - 1) * 100 for k, p in enumerate(prices) if (high := max(prices[: k + 1])) > 0]
    total = (prices[-1] / prices[0] - 1) * 100 if prices[0] else None
    return total, statistics.stdev(returns) if len(returns) > 1 else None, min(falls, default=None)


def test_every_period_equals_a_walk_along_it(spark):
    """Made-up prices with zeros, negative ones and a price a million times too large."""
    dice = random.Random(1)
    prices = {s: [dice.choice([1.0, 2.0, 3.5, 3.5, 7.25, 0.0] + odd) for _ in DAYS] for s, odd in (("A", []), ("B", [-1.0, -4.0, 1e6]))}

    def cell(symbol: str, k: int) -> tuple:
        before = prices[symbol][k - 1] if k else 0
        return (1, symbol, symbol, symbol, prices[symbol][k], (prices[symbol][k] / before - 1) * 100 if before else None)

    kind = "k int, trade_date date, cells array<struct<position: int, symbol: string, series: string, display_name: string, price: double, return_pct: double>>"
    by_day = spark.createDataFrame([(k, d, [cell(s, k) for s in prices]) for k, d in enumerate(DAYS)], kind)
    ranges = [(a, b) for a in range(len(DAYS)) for b in range(a + 1, len(DAYS) + 1)]
    requests = [(k, a, b, b - a, None) for k, (a, b) in enumerate(ranges)] + [(-1, 0, 0, 0, "empty_range"), (-2, None, None, 0, "bad_date")]
    ranged = spark.createDataFrame(requests, "request_id long, c_start int, c_end int, n_rows long, reason string")
    found = {(r.request_id, r.symbol): tuple(r)[2:] for r in period_performance(ranged, by_day).collect()}
    assert len(found) == 2 * len(ranges)
    for (request, symbol), (first, last, n, *figures) in found.items():
        a, b = ranges[request]
        assert (first, last, n) == (DAYS[a], DAYS[b - 1], b - a)
        for got, expected in zip(figures, walk(prices[symbol][a:b])):
            assert got == expected or got == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert period_performance(ranged.where("reason IS NOT NULL"), by_day.where(F.lit(False))).collect() == []
