-- Every symbol's daily percent returns, missing prices as zero.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
), filled AS (
  SELECT symbol, trade_date, coalesce(price, 0.0) AS price FROM current_quote
), lagged AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM filled
)
SELECT symbol, trade_date, price, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct FROM lagged
