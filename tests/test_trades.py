"""Trade figures, report instruments and quote checks on small tables worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

from quoteflow import schemas
from quoteflow.operators import ticks as TK
from quoteflow.plans import panel, quotes, reports, ticks

DAY = date(2024, 7, 1)


def _at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 7, 1, hour, minute)


# Made up for the test: id 1 is delivered twice, id 2 names two trades, id 4 has no price.
FEED = [
    (1, "AAA", _at(9), 10.0, 5, "X", None, _at(9, 1)),
    (1, "AAA", _at(9), 10.0, 5, "X", None, _at(12)),
    (2, "AAA", _at(10), 12.0, 7, "X", None, _at(10, 1)),
    (2, "AAA", _at(11), 9.0, 1, "X", None, _at(11, 1)),
    (3, "BBB", _at(9), 1.0, None, None, None, _at(9, 1)),
    (4, "AAA", _at(15), None, 100, "X", None, _at(15, 1)),
]


def _feed(spark):
    return spark.createDataFrame(FEED, schemas.TICKS)


def test_bars_take_each_trade_once(spark):
    rows = {tuple(r) for r in TK.daily_bars(_feed(spark)).collect()}
    assert rows == {("AAA", DAY, 10.0, 12.0, 9.0, 9.0, 13, 2), ("BBB", DAY, 1.0, 1.0, 1.0, 1.0, None, 1)}


def test_a_delivery_without_its_venue_is_still_a_copy(spark):
    copy = (1, "AAA", _at(9), 10.0, 5, None, None, _at(13))
    twice = spark.createDataFrame([*FEED, copy], schemas.TICKS)
    assert {tuple(r) for r in TK.daily_bars(twice).collect()} == {tuple(r) for r in TK.daily_bars(_feed(spark)).collect()}


def test_bars_of_odd_rows(spark):
    """Made up for the test: ids that come back on another day, for another symbol, with another size, or are missing."""
    next_day = datetime(2024, 7, 2, 9)
    rows = [
        (1, "AAA", _at(9), 10.0, 5), (1, "AAA", _at(9), 10.0, 6), (1, "AAA", next_day, 8.0, 1), (1, "BBB", _at(9), 10.0, 5),
        (None, "AAA", _at(8), 11.0, 2), (None, "AAA", _at(8), 11.0, 2), (2, "AAA", _at(9), 10.0, None), (3, None, _at(9), 4.0, 1),
    ]
    feed = spark.createDataFrame([(*r, None, None, _at(16)) for r in rows * 2], schemas.TICKS)
    assert {tuple(r) for r in TK.daily_bars(feed.repartition(5)).collect()} == {
        ("AAA", DAY, 11.0, 11.0, 10.0, 10.0, 13, 2), ("AAA", date(2024, 7, 2), 8.0, 8.0, 8.0, 8.0, 1, 1),
        ("BBB", DAY, 10.0, 10.0, 10.0, 10.0, 5, 1), (None, DAY, 4.0, 4.0, 4.0, 4.0, 1, 1),
    }
    assert TK.daily_bars(feed.limit(0)).collect() == []


def test_closes_ignore_trades_without_price(spark):
    rows = {tuple(r) for r in TK.daily_closes(_feed(spark)).collect()}
    assert rows == {("AAA", DAY, 9.0, _at(11)), ("BBB", DAY, 1.0, _at(9))}


def test_one_row_per_id_is_the_earliest_received(spark):
    rows = {r.tick_id: (r.ts, r.received_at) for r in TK.dedupe_ticks(_feed(spark)).collect()}
    assert rows == {1: (_at(9), _at(9, 1)), 2: (_at(10), _at(10, 1)), 3: (_at(9), _at(9, 1)), 4: (_at(15), _at(15, 1))}


def test_latest_returns_read_the_feed_once_for_their_symbols(spark, sf_small):
    plan = ticks.tick_latest_returns(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "FileScan" in x and "ticks.parquet" in x]
    assert len(scans) == 1 and "In(symbol" in scans[0]


def _land(spark, folder: str, instruments: list, bars: list, requests: list) -> str:
    for name, rows, schema in (
        ("instruments", instruments, schemas.INSTRUMENTS),
        ("daily_quotes", bars, schemas.DAILY_QUOTES),
        ("report_requests", requests, schemas.REPORT_REQUESTS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _instrument(k: int):
    return (f"S{k}", f"series_{k}", f"Name {k}", k, "equity", "USD", "X", date(2020, 1, 1), None)


def _bar(symbol: str, day: int, price: float):
    return (symbol, date(2024, 1, day), price, price, price, price, price, 1, datetime(2024, 2, 1))


def test_reports_take_any_number_of_instruments(spark, scratch):
    n = 1001
    bars = [_bar(f"S{k}", day, 10.0 * day) for k in range(1, n + 1) for day in (1, 2)]
    request = [(1, datetime(2024, 3, 1), "01/01/2024", "03/01/2024", "someone@example.com")]
    folder = _land(spark, os.path.join(scratch, "many"), [_instrument(k) for k in range(1, n + 1)], bars, request)
    found = reports.report_summaries(spark, folder)
    assert {(r.symbol, r.n_rows, r.return_pct) for r in found.collect()} == {(f"S{k}", 2, 100.0) for k in range(1, n + 1)}
    assert panel.align_calendar(spark, folder).count() == 2 * n


def test_quarantine_is_empty_for_clean_quotes(spark, scratch):
    folder = _land(spark, os.path.join(scratch, "clean"), [_instrument(1)], [_bar("S1", 1, 5.0)], [])
    assert quotes.quarantine_quotes(spark, folder).collect() == []
