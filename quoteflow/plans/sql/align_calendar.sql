-- Report instruments on the union of their quote dates.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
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
SELECT symbol, trade_date, price FROM aligned
