"""The stored returns table: equal to the returns of what has been merged, after every merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators.quotes import current_quotes
from quoteflow.operators.returns import daily_returns
from quoteflow.sources import tables
from quoteflow.streaming import returns as SRT
from tests.oracle import assert_same_rows

KEY = ["symbol", "trade_date"]


def test_every_merge_leaves_the_returns_of_all_rows_so_far(spark, odd, tmp_path):
    quotes, store = tables.read_daily_quotes(spark, odd), str(tmp_path / "store")
    part = F.pmod(F.hash("symbol", "trade_date", "fetched_at"), F.lit(3))
    assert SRT.read_returns(spark, store).count() == 0
    for merged in ([2], [2, 0], [2, 0, 0], [2, 0, 0, 1]):
        SRT.merge_returns(spark, quotes.where(part == merged[-1]), store)
        expected = daily_returns(current_quotes(quotes.where(part.isin(merged))))
        assert_same_rows(SRT.read_returns(spark, store), expected.toPandas(), KEY)


def test_a_price_changes_its_own_return_and_the_next_across_years(spark, tmp_path):
    """Made-up prices of one symbol, years apart, with a late price between them."""
    store = str(tmp_path / "store")

    def bars(*rows):
        names = schemas.DAILY_QUOTES.fieldNames()
        made = [{"symbol": "A", "trade_date": dt.date.fromisoformat(d), "adj_close": p, "fetched_at": dt.datetime(2025, 1, day)} for d, p, day in rows]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], schemas.DAILY_QUOTES)

    def table():
        return {str(r.trade_date): r.return_pct for r in SRT.read_returns(spark, store).collect()}

    SRT.merge_returns(spark, bars(("2010-01-04", 1.0, 1), ("2010-01-05", 2.0, 1), ("2010-01-06", 4.0, 1), ("2020-07-01", 8.0, 1), ("2020-07-02", 4.0, 1)), store)
    assert table() == {"2010-01-04": None, "2010-01-05": 100.0, "2010-01-06": 100.0, "2020-07-01": 100.0, "2020-07-02": -50.0}
    files = set(SRT._read(spark, list(SRT._parts(spark, store).values())).inputFiles())

    assert SRT.merge_returns(spark, bars(("2015-03-02", 16.0, 1)), store) == ["2015-01-01"]
    assert table() == {"2010-01-04": None, "2010-01-05": 100.0, "2010-01-06": 100.0, "2015-03-02": 300.0, "2020-07-01": -50.0, "2020-07-02": -50.0}
    replaced = files - set(SRT._read(spark, list(SRT._parts(spark, store).values())).inputFiles())
    assert replaced and all("quarter=2020-07-01/edge=true" in f for f in replaced)

    SRT.merge_returns(spark, bars(("2010-01-06", 32.0, 2), ("2015-03-02", 16.0, 1), ("2010-01-05", None, 2)), store)
    assert table()["2010-01-05"] == -100.0 and table()["2010-01-06"] is None
    SRT.merge_returns(spark, bars(("2010-01-06", 5.0, 1)), store)
    assert [r.price for r in SRT.read_returns(spark, store).where("trade_date = '2010-01-06'").collect()] == [32.0]
    assert SRT.merge_returns(spark, bars(("2010-01-06", 5.0, 1)).limit(0), store) == []
