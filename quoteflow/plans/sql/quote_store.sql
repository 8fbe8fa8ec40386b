-- The latest download of each symbol and date, as one whole row.
SELECT DISTINCT symbol, trade_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close, volume, fetched_at
FROM daily_quotes QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY symbol, trade_date)
