"""Landed tables in other formats read with the declared schemas."""

from __future__ import annotations

import os

import pytest

from quoteflow.operators.quotes import current_quotes
from quoteflow.sources import tables
from quoteflow.streaming.runner import run_until_caught_up
from quoteflow.streaming import quotes as SQ


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_other_landing_formats_read_alike(spark, sf_small, scratch, fmt):
    parquet = tables.read_daily_quotes(spark, sf_small)
    writer = parquet.write.format(fmt).options(**tables.FORMAT_OPTIONS[fmt])
    writer.save(os.path.join(scratch, f"daily_quotes.{fmt}"))
    landed = tables.read_table(spark, scratch, "daily_quotes", fmt)
    assert landed.schema == parquet.schema
    assert landed.exceptAll(parquet).count() == 0 and parquet.exceptAll(landed).count() == 0
    assert current_quotes(landed).exceptAll(current_quotes(parquet)).count() == 0


def test_streams_read_other_formats(spark, sf_small, scratch):
    parquet = tables.read_daily_quotes(spark, sf_small)
    landing = os.path.join(scratch, "landing")
    parquet.write.format("json").options(**tables.FORMAT_OPTIONS["json"]).save(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_until_caught_up(SQ.start_quote_upsert(tables.read_stream(spark, landing, "daily_quotes", fmt="json"), out, ck))
    assert SQ.read_current_quotes(spark, out).count() == current_quotes(parquet).count()


def test_unknown_format_is_refused(spark, sf_small):
    with pytest.raises(ValueError):
        tables.read_table(spark, sf_small, "daily_quotes", "xlsx")
