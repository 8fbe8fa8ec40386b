"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from quoteflow.plans import quotes, requests, ticks
from tests.oracle import run_duckdb

EXACT_RETURNS = """
WITH current_quote AS (
  SELECT symbol, trade_date,
         coalesce(arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at), 0.0) AS price
  FROM daily_quotes GROUP BY symbol, trade_date
), lagged AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM current_quote
)
SELECT symbol, (price / prev - 1) * 100 AS r FROM lagged WHERE prev IS NOT NULL AND prev <> 0
"""


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_return_percentiles_within_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    values = run_duckdb(EXACT_RETURNS, tables_dir)
    got = {r.symbol: r for r in quotes.approx_return_percentiles(spark, tables_dir).collect()}
    groups = {s: sorted(g["r"].tolist()) for s, g in values.groupby("symbol")}
    assert set(got) == set(groups)
    for symbol, xs in groups.items():
        n = len(xs)
        row = got[symbol]
        assert row.n_returns == n
        for q, answer in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            k = max(1, math.ceil(q * n))
            ranks = [j + 1 for j, x in enumerate(xs) if x == answer]
            assert ranks and min(abs(j - k) for j in ranks) <= 0.01 * n, (symbol, q)


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_distinct_recipients_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = run_duckdb(
        """
        WITH r AS (SELECT request_id, any_value(submitted_at) AS t, any_value(recipient) AS who
                   FROM report_requests GROUP BY request_id)
        SELECT CAST(date_trunc('month', t) AS DATE) AS month, count(DISTINCT lower(trim(who))) AS n
        FROM r WHERE trim(who) <> '' GROUP BY 1
        """,
        tables_dir,
    )
    got = {r.month: r.n_recipients for r in requests.approx_distinct_recipients(spark, tables_dir).collect()}
    want = {m.date(): n for m, n in zip(exact["month"], exact["n"])}
    assert set(got) == set(want)
    assert all(_within(got[m], want[m]) for m in want)


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_active_symbols_within_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = run_duckdb(
        "SELECT CAST(ts AS DATE) AS d, count(DISTINCT symbol) AS n FROM ticks WHERE price IS NOT NULL GROUP BY 1",
        tables_dir,
    )
    got = {r.trade_date: r.n_symbols for r in ticks.approx_active_symbols(spark, tables_dir).collect()}
    want = {d.date(): n for d, n in zip(exact["d"], exact["n"])}
    assert set(got) == set(want)
    assert all(_within(got[d], want[d]) for d in want)
