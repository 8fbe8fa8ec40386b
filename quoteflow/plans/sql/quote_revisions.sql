-- Bars downloaded at two or more distinct times.
SELECT symbol, trade_date, count(DISTINCT fetched_at) AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS first_price,
       arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS last_price
FROM daily_quotes
GROUP BY symbol, trade_date
HAVING count(DISTINCT fetched_at) >= 2
