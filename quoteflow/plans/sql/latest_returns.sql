-- Latest return and record count per report instrument in the first half of 2024.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price
  FROM daily_quotes
  WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2024-07-01'
  GROUP BY symbol, trade_date
), report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
), calendar AS (
  SELECT DISTINCT q.trade_date FROM current_quote q JOIN report r ON q.symbol = r.symbol
), aligned AS (
  SELECT r.symbol, r.series, r.position, c.trade_date, q.price, q.symbol IS NOT NULL AS has_quote
  FROM calendar c CROSS JOIN report r
  LEFT JOIN current_quote q ON q.symbol = r.symbol AND q.trade_date = c.trade_date
), lagged AS (
  SELECT symbol, trade_date, coalesce(price, 0.0) AS price,
         lag(coalesce(price, 0.0)) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev
  FROM aligned
), returns AS (
  SELECT symbol, trade_date, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct FROM lagged
), latest AS (
  SELECT symbol, max(trade_date) AS last_date, count(*) AS n_rows,
         arg_max_null(return_pct, trade_date) AS return_pct
  FROM returns GROUP BY symbol
)
SELECT symbol, last_date, n_rows, return_pct, CASE WHEN return_pct IS NULL OR isnan(return_pct) THEN 'nan%'
            ELSE regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100), '0$', '') || '%' END AS return_label FROM latest
