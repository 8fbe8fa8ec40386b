-- Each symbol's last date and the return on it, even when NULL.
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
), returns AS (
  SELECT symbol, trade_date, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct FROM lagged
), latest AS (
  SELECT symbol, max(trade_date) AS last_date, arg_max_null(return_pct, trade_date) AS return_pct
  FROM returns GROUP BY symbol
)
SELECT symbol, last_date, return_pct, CASE WHEN return_pct IS NULL OR isnan(return_pct) THEN 'nan%'
            ELSE regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100), '0$', '') || '%' END AS return_label FROM latest
