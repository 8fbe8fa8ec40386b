-- Every landed bar projected onto its adjusted close, NaN as NULL.
SELECT symbol, trade_date, fetched_at, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price
FROM daily_quotes
