"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from quoteflow.operators import panel as P
from quoteflow.plans import common, panel, quotes, reports, ticks


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.report_summaries, reports.report_charts, reports.slice_by_request, reports.as_of_report_summaries],
)
def test_request_jobs_use_no_nested_loop_or_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_request_side_is_shuffled_once(spark, sf_small):
    plan = _plan(reports.report_summaries(spark, sf_small))
    assert plan.count("Exchange hashpartitioning(request_id") == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_symbol_and_period_filters_reach_the_scan(spark, sf_small):
    plan = _plan(reports.latest_returns(spark, sf_small))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan
    assert "In(symbol" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(quotes.daily_returns(spark, sf_small))
    assert "ReadSchema: struct<symbol:string,trade_date:date,adj_close:double,fetched_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [quotes.daily_returns, quotes.previous_price, panel.aligned_returns, ticks.tick_returns])
def test_windows_are_partitioned(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "Exchange SinglePartition" not in plan


def test_daily_bars_shuffle_the_trades_once(spark, sf_small):
    plan = _plan(ticks.tick_daily_bars(spark, sf_small))
    assert plan.count("Exchange ") == 2  # the trades, then one row for each symbol and day of a range
    assert "Exchange rangepartitioning(symbol" in plan and "HashAggregate" not in plan


def test_pivot_then_unpivot_restores_the_panel(spark, sf_small):
    report = common.report_list(spark, sf_small)
    aligned = P.align_calendar(common.report_current_quotes(spark, sf_small, report), report)
    wide = P.pivot_wide(aligned, report)
    back = P.unpivot_long(wide, [i.series for i in report])
    by_series = {i.series: i.symbol for i in report}
    restored = {(by_series[r.series], r.trade_date, r.price) for r in back.collect()}
    original = {(r.symbol, r.trade_date, r.price) for r in aligned.collect()}
    assert restored == original
    assert back.count() == aligned.count()


def test_pivot_handles_awkward_names(spark):
    import datetime as dt

    from quoteflow.operators.quotes import ReportInstrument

    # Invented instruments whose names hold a dot, a backtick and a space.
    report = [ReportInstrument("A.B", "s.one", "One", 1), ReportInstrument("C`D", "s`two", "Two", 2)]
    day = dt.date(2024, 1, 2)
    long = spark.createDataFrame([("A.B", day, 1.0), ("C`D", day, None)], "symbol string, trade_date date, price double")
    wide = P.pivot_wide(long, report)
    assert wide.columns == ["trade_date", "s.one", "s`two"]
    back = P.unpivot_long(wide, ["s.one", "s`two"]).collect()
    assert sorted((r.series, r.price) for r in back) == [("s.one", 1.0), ("s`two", None)]
