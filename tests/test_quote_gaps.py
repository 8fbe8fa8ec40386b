"""Quote gaps on a hand-worked fortnight."""

from __future__ import annotations

import datetime as dt

from quoteflow.operators.quotes import quote_gaps_by_exchange


def test_holidays_and_missed_downloads(spark):
    def day(k: int) -> dt.date:
        return dt.date(2024, 1, k)  # the 1st is a Monday

    instruments = [("A", "X", None, None), ("B", "X", day(3), day(9)), ("C", "Y", day(8), None), ("D", "Z", dt.date(2030, 1, 1), None)]
    held = {"A": [1, 2, 4, 5, 6, 8, 9, 10, 12], "B": [2, 4, 8, 8], "C": [9, 10, 11, 12], "?": [3]}
    quotes = spark.createDataFrame([(s, day(k)) for s, days in held.items() for k in days], "symbol string, trade_date date")
    listed = spark.createDataFrame(instruments, "symbol string, exchange string, listed_on date, delisted_on date")
    found = {r.exchange: tuple(r)[1:] for r in quote_gaps_by_exchange(quotes, listed).collect()}
    assert found == {
        "X": (2024, 10, [day(3), day(11)], [day(5), day(9)], 2),
        "Y": (2024, 5, [day(8)], [], 0),
    }
    assert quote_gaps_by_exchange(quotes.limit(0), listed).collect() == []
