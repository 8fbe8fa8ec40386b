-- The current-quote table after all downloads: latest download per symbol and day.
SELECT symbol, trade_date,
       arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
       max(fetched_at) AS fetched_at
FROM daily_quotes GROUP BY symbol, trade_date
