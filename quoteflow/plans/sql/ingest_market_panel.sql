-- The zero-filled wide panel of the first half of 2024.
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
)
SELECT trade_date,
       coalesce(max(price) FILTER (WHERE series = 'USD_NVL'), 0.0) AS USD_NVL,
       coalesce(max(price) FILTER (WHERE series = 'TQX500'), 0.0) AS TQX500,
       coalesce(max(price) FILTER (WHERE series = 'MRB50'), 0.0) AS MRB50
FROM aligned GROUP BY trade_date
