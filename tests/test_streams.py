"""Streams equal their batch counterparts, across a stop and restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators import reports as R
from quoteflow.plans import quotes, reports, streams, ticks
from quoteflow.plans.common import returns_panel
from quoteflow.sources import tables
from quoteflow.streaming import quotes as SQ
from quoteflow.streaming import requests as SR
from quoteflow.streaming import returns as SRT
from quoteflow.streaming import ticks as ST
from quoteflow.streaming.runner import run_until_caught_up
from tests.oracle import assert_same_rows

PARTS = 4


def _split(src: str, folder: str, n: int = PARTS) -> list:
    """Cut a table file into ``n`` pieces that keep its row order."""
    table = pq.read_table(src)
    step = (table.num_rows + n - 1) // n
    os.makedirs(folder, exist_ok=True)
    return [table.slice(i * step, step) for i in range(n)]


def _land(pieces, folder: str, indexes) -> None:
    for i in indexes:
        pq.write_table(pieces[i], f"{folder}/part-{i:03d}.parquet")


def _replay_last_batch(checkpoint: str) -> None:
    """Forget that the last micro-batch committed, so a restart runs it again."""
    commits = sorted(
        (int(name), name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()
    )
    last = commits[-1][1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


def _run_in_two_halves(spark, tmp_path, source: str, name: str, start, compact=None):
    """Land half the files, run, force a replay, optionally compact, land the rest, restart."""
    pieces = _split(source, str(tmp_path / "landing"))
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(pieces, landing, range(PARTS // 2))
    run_until_caught_up(start(tables.read_stream(spark, landing, name, max_files_per_trigger=1), out, ck))
    _replay_last_batch(ck)
    if compact is not None:
        compact(spark, out)
    _land(pieces, landing, range(PARTS // 2, PARTS))
    run_until_caught_up(start(tables.read_stream(spark, landing, name, max_files_per_trigger=1), out, ck))
    return out


def _rows(df):
    return df.toPandas()


TRADE_STREAMS = [
    (ST.start_closes, ST.read_closes, ticks.tick_daily_closes, ["symbol", "trade_date"]),
    (ST.start_bars, ST.read_bars, ticks.tick_daily_bars, ["symbol", "trade_date"]),
]


@pytest.mark.parametrize("start,read,batch,key", TRADE_STREAMS)
def test_trade_streams_equal_batch(spark, odd, tmp_path, start, read, batch, key):
    """Whatever the order of the feed, and with trade ids that are used again."""
    source = tables.table_path(odd, "ticks")
    out = _run_in_two_halves(spark, tmp_path, source, "ticks", start, compact=ST.compact_views)
    expected = batch(spark, odd)
    assert_same_rows(read(spark, out).select(*expected.columns), _rows(expected), key)


def test_trade_log_equals_batch(spark, sf_mid, tmp_path):
    """The feed lands in arrival order, so first seen is also earliest delivered."""
    source = tables.table_path(sf_mid, "ticks")
    out = _run_in_two_halves(spark, tmp_path, source, "ticks", ST.start_trade_log, compact=ST.compact_views)
    expected = ticks.dedupe_ticks(spark, sf_mid)
    assert_same_rows(ST.read_trades(spark, out).select(*expected.columns), _rows(expected), ["tick_id"])


def test_returns_table_resumes(spark, odd, tmp_path):
    """A micro-batch that runs again after a stop leaves the table as it was."""
    source = tables.table_path(odd, "daily_quotes")
    out = _run_in_two_halves(spark, tmp_path, source, "daily_quotes", SRT.start_returns)
    assert_same_rows(SRT.read_returns(spark, out), _rows(quotes.daily_returns(spark, odd)), ["symbol", "trade_date"])


def test_first_file_decides_a_trade(spark, tmp_path):
    """A later file with an earlier delivery of a trade changes nothing, though both wait when the stream starts."""
    at = dt.datetime(2024, 7, 1, 9)
    folder = tmp_path / "ticks.parquet"
    for hour, price in ((12, 1.0), (10, 2.0)):  # made-up deliveries of one trade
        row = (7, "AAA", at, price, 5, "X", None, at.replace(hour=hour))
        spark.createDataFrame([row], schemas.TICKS).coalesce(1).write.mode("append").parquet(str(folder))
        time.sleep(1.1)  # files are taken in the order of their times
    assert [r.price for r in streams.stream_dedupe_ticks(spark, str(tmp_path)).collect()] == [1.0]


def test_waiting_files_are_taken_together(spark, sf_small, tmp_path):
    """The trade log needs one micro-batch for each run, not for each file, and passes no trade on twice."""
    whole, state = tables.read_ticks(spark, sf_small), tmp_path / "state"
    for part in (F.col("tick_id") % 2 == 0, F.col("tick_id") % 3 > 0):  # ids that fit both land twice
        whole.where(part).repartition(3).write.mode("append").parquet(str(tmp_path / "ticks.parquet"))
        log = streams.stream_dedupe_ticks(spark, str(tmp_path), str(state))
    assert len(list((state / "out" / "trades").glob("batch_id=*"))) == 2
    ids = whole.where("tick_id % 2 = 0 or tick_id % 3 > 0").select("tick_id").distinct()
    assert log.count() == ids.count() == log.join(ids, "tick_id").count()


def test_message_stream_resumes(spark, odd, tmp_path):
    """Messages equal those of the batch job when requests land between two runs, copies among them."""
    for name in ("instruments", "daily_quotes"):
        os.symlink(tables.table_path(odd, name), tmp_path / f"{name}.parquet")
    landed, state = str(tmp_path / "report_requests.parquet"), str(tmp_path / "state")
    whole = tables.read_report_requests(spark, odd)
    sizes = []
    for part in (F.col("request_id") % 2 == 0, F.col("request_id") % 3 > 0):  # ids that fit both land twice
        whole.where(part).coalesce(1).write.mode("append").parquet(landed)
        sizes.append(streams.stream_market_reports(spark, str(tmp_path), state).count())
    assert 0 < sizes[0] < sizes[1]
    expected = reports.write_reports(spark, str(tmp_path)).toPandas()
    again = streams.stream_market_reports(spark, str(tmp_path), state)
    assert_same_rows(again, expected, ["request_id"])
    rejected = reports.report_rejects(spark, str(tmp_path)).toPandas()
    assert_same_rows(SR.read_rejects(spark, f"{state}/out"), rejected, ["request_id"])


def test_stream_job_resumes_from_its_folder(spark, sf_small, tmp_path):
    """A second run with more files landed neither loses nor repeats trades."""
    folder = tmp_path / "tables" / "ticks.parquet"
    whole = tables.read_ticks(spark, sf_small)
    state = str(tmp_path / "state")
    for part in (0, 1):
        whole.where(F.col("tick_id") % 2 == part).coalesce(1).write.mode("append").parquet(str(folder))
        bars = streams.stream_tick_bars(spark, str(tmp_path / "tables"), state)
    assert_same_rows(bars, _rows(ticks.tick_daily_bars(spark, sf_small)), ["symbol", "trade_date"])


def test_quote_upsert_stream(spark, odd, tmp_path):
    out = _run_in_two_halves(
        spark, tmp_path, tables.table_path(odd, "daily_quotes"), "daily_quotes", SQ.start_quote_upsert, compact=SQ.compact
    )
    expected = quotes.scan_daily_quotes(spark, odd)
    assert_same_rows(SQ.read_current_quotes(spark, out).select(*expected.columns), _rows(expected), ["symbol", "trade_date"])


def test_request_stream_equals_batch(spark, odd, tmp_path):
    rp = returns_panel(spark, odd)
    panel = R.prepare_report_panel(rp.returns, keep_cells=True)

    def start(stream, out, ck):
        return SR.start_request_answers(stream, panel, out, ck, messages=True)

    out = _run_in_two_halves(spark, tmp_path, tables.table_path(odd, "report_requests"), "report_requests", start)
    expected = reports.report_summaries(spark, odd)
    assert_same_rows(SR.read_summaries(spark, out), _rows(expected), ["request_id", "symbol"])
    rejects = reports.report_rejects(spark, odd)
    assert_same_rows(SR.read_rejects(spark, out), _rows(rejects), ["request_id"])
    messages = reports.outbox_messages(spark, odd)
    assert_same_rows(SR.read_messages(spark, out), _rows(messages), ["request_id"])
