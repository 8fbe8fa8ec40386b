-- Every symbol's current quotes with the price on its previous trading date.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_price
FROM current_quote
