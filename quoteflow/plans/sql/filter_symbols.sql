-- Current quotes of the instruments that reports list.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
), report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
)
SELECT q.symbol, q.trade_date, q.price FROM current_quote q JOIN report r ON q.symbol = r.symbol
