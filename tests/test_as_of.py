"""As-of figures on invented downloads with early, late and revised fetches."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from quoteflow import schemas
from quoteflow.operators import asof
from quoteflow.plans import reports
from tests.oracle import assert_same_rows, reference_sql


def _tables(seed: int, bulk: bool = False):
    """Invented quotes: each date fetched once or twice, some early, some months late; or (``bulk``) all first fetched at once."""
    rng = random.Random(seed)
    instruments = [
        ("AAA", "AAA", "Alpha", 1, "index", "USD", "XA", dt.date(2000, 1, 1), None),
        ("BBB", "BBB", "Beta", 2, "index", "USD", "XB", dt.date(2000, 1, 1), None),
        ("CCC", "CCC", "Gamma", None, "equity", "USD", "XC", dt.date(2000, 1, 1), None),
    ]
    quotes = []
    start = dt.date(2023, 1, 1)
    for i in range(160):
        day = start + dt.timedelta(days=i)
        for symbol in ("AAA", "BBB", "CCC"):
            if rng.random() < 0.25:
                continue
            lag_hours = rng.choice([-30, -5, 2, 20, 26, 50, 24 * 40, 24 * 120])
            fetched = dt.datetime.combine(day, dt.time(18)) + dt.timedelta(hours=lag_hours)
            if bulk:
                fetched = dt.datetime.combine(start, dt.time(9)) + dt.timedelta(days=170)
            price = rng.choice([None, 0.0, 10.0 + rng.random(), 20.0 + rng.random()])
            quotes.append((symbol, day, price, price, price, price, price, 1, fetched))
            if rng.random() < 0.2:
                revised = fetched + dt.timedelta(hours=rng.choice([3, 30, 24 * 60]))
                quotes.append((symbol, day, price, price, price, price, 30.0 + rng.random(), 1, revised))
    requests = []
    for rid in range(300):
        s = start + dt.timedelta(days=rng.randint(-20, 170))
        e = s + dt.timedelta(days=rng.randint(-5, 90))
        submitted = dt.datetime.combine(start, dt.time(0)) + dt.timedelta(hours=rng.randint(0, 24 * 200))
        # Texts and addresses are made up for the test.
        requests.append((rid, submitted, s.strftime("%d/%m/%Y"), e.strftime("%d/%m/%Y"), f"u{rid}@example.com"))
    return instruments, quotes, requests


@pytest.mark.parametrize(("seed", "bulk"), [(1, False), (2, False), (3, False), (4, True)])
def test_as_of_matches_brute_force(spark, tmp_path, seed, bulk):
    root = str(tmp_path / f"asof{seed}")
    instruments, quotes, requests = _tables(seed, bulk)
    for name, rows in (("instruments", instruments), ("daily_quotes", quotes), ("report_requests", requests)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    con = duckdb.connect()
    for name in ("instruments", "daily_quotes", "report_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    expected = con.sql(reference_sql("as_of_report_summaries")).df()
    assert len(expected) > (20 if bulk else 100)
    got = reports.as_of_report_summaries(spark, root)
    assert_same_rows(got, expected, ["request_id", "symbol"])


def test_a_bulk_download_has_one_entry_per_day(spark):
    first, fetched = dt.date(2020, 1, 1), dt.datetime(2021, 1, 1, 12)
    rows = [("AAA", first + dt.timedelta(days=k), fetched, 1.0) for k in range(366)]
    panel = asof.AsOfPanel(spark.createDataFrame(rows, "symbol string, trade_date date, fetched_at timestamp_ntz, price double"))
    sizes = [len(r.exceptions) for r in panel.exceptions.collect()]
    assert len(sizes) == 367 and set(sizes) == {1}
