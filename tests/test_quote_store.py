"""The stored quote history: however downloads are divided among merges, and which quarters they touch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quoteflow.sources import periods, tables
from tests.oracle import assert_same_rows, reference_sql, run_duckdb


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 0, 1, 2)])
def test_any_division_among_merges_gives_the_same_table(spark, odd, tmp_path, order):
    quotes, store = tables.read_daily_quotes(spark, odd), str(tmp_path / "store")
    for part in order:
        periods.merge_downloads(spark, quotes.where(F.pmod(F.hash("symbol", "fetched_at"), F.lit(3)) == part), store)
    assert_same_rows(periods.read_quotes(spark, store), run_duckdb(reference_sql("quote_store"), odd), ["symbol", "trade_date"])


def test_merges_and_reads_keep_to_their_quarters(spark, sf_small, tmp_path):
    quotes, store = tables.read_daily_quotes(spark, sf_small), str(tmp_path / "store")
    periods.merge_downloads(spark, quotes, store)
    before = set(periods.read_quotes(spark, store).inputFiles())
    late = quotes.where("trade_date >= '2024-05-01' AND trade_date < '2024-06-01'").withColumn("adj_close", F.lit(1.0)).withColumn("fetched_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    assert periods.merge_downloads(spark, late, store) == ["2024-04-01"]
    after = set(periods.read_quotes(spark, store).inputFiles())
    assert {f for f in after - before} and all("quarter=2024-04-01" in f for f in before ^ after)

    half = periods.read_quotes(spark, store, "2023-11-15", "2024-05-15")
    assert {f.split("quarter=")[1][:10] for f in half.inputFiles()} == {"2023-10-01", "2024-01-01", "2024-04-01"}
    assert half.agg(F.min("trade_date") >= "2023-11-15", F.max("trade_date") < "2024-05-15").first()[:] == (True, True)
    assert half.where("trade_date >= '2024-05-01' AND adj_close <> 1").count() == 0
    assert periods.merge_downloads(spark, quotes.limit(0), store) == []


def test_a_merge_that_stopped_midway_does_not_count(spark, sf_small, tmp_path):
    quotes, store = tables.read_daily_quotes(spark, sf_small), str(tmp_path / "store")
    assert periods.read_quotes(spark, store).count() == 0
    periods.merge_downloads(spark, quotes.where("trade_date < '2020-01-01'"), store)
    held = periods.read_quotes(spark, store).count()
    periods.merge_downloads(spark, quotes, store)
    last = max(f for f in os.listdir(store) if f.startswith("merge=2"))
    os.rename(f"{store}/{last}/_SUCCESS", f"{store}/{last}/_STOPPED")
    assert periods.read_quotes(spark, store).count() == held
    periods.merge_downloads(spark, quotes, store)
    assert_same_rows(periods.read_quotes(spark, store), run_duckdb(reference_sql("quote_store"), sf_small), ["symbol", "trade_date"])
