-- Current quotes of every symbol in the first half of 2024, end exclusive.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, price FROM current_quote
WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2024-07-01'
