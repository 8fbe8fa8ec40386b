"""Calendar ordinals, the day index and range lookups against brute force."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from quoteflow.operators.calendar import calendar_ordinals, day_index, lookup_range


def _calendar(n: int, seed: int) -> list[dt.date]:
    rng = random.Random(seed)
    return sorted({dt.date(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 5000)) for _ in range(n)})


def test_ordinals_rank_dates_across_years(spark):
    for n, seed in ((1, 1), (3, 2), (400, 3)):
        days = _calendar(n, seed)
        df = spark.createDataFrame([(d,) for d in days], "trade_date date")
        got = sorted((r.trade_date, r.k) for r in calendar_ordinals(df).collect())
        assert got == [(d, i) for i, d in enumerate(days)]


def test_range_lookup_counts_dates_in_half_open_periods(spark):
    days = _calendar(300, 7)
    calendar = calendar_ordinals(spark.createDataFrame([(d,) for d in days], "trade_date date"))
    index = day_index(calendar)
    rng = random.Random(11)
    base = dt.date(2009, 6, 1)
    periods = []
    for i in range(400):
        s = base + dt.timedelta(days=rng.randint(0, 6000))
        e = s + dt.timedelta(days=rng.randint(-40, 900))
        periods.append((i, s, e))
    periods.append((400, None, days[0]))
    requests = spark.createDataFrame(periods, "request_id long, s date, e date")
    got = {r.request_id: (r.n_rows, r.c_end) for r in lookup_range(requests, index, F.col("s"), F.col("e")).collect()}
    for i, s, e in periods:
        if s is None:
            assert got[i][0] == 0
            continue
        inside = [d for d in days if s <= d < e]
        assert got[i][0] == len(inside), (s, e)
        if inside:
            assert got[i][1] - 1 == bisect.bisect_left(days, inside[-1])
