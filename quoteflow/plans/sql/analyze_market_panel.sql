-- Daily returns of each series of the first-half-2024 zero-filled panel, by previous row.
WITH report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
), current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price
  FROM daily_quotes
  WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2024-07-01'
  GROUP BY symbol, trade_date
), calendar AS (
  SELECT DISTINCT q.trade_date FROM current_quote q JOIN report r ON q.symbol = r.symbol
), grid AS (
  SELECT r.series, c.trade_date, coalesce(q.price, 0.0) AS price
  FROM calendar c CROSS JOIN report r
  LEFT JOIN current_quote q ON q.symbol = r.symbol AND q.trade_date = c.trade_date
), returns AS (
  SELECT series, trade_date,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct
  FROM (SELECT *, lag(price) OVER (PARTITION BY series ORDER BY trade_date) AS prev FROM grid)
)
SELECT trade_date,
       max(return_pct) FILTER (WHERE series = 'USD_NVL') AS USD_NVL,
       max(return_pct) FILTER (WHERE series = 'TQX500') AS TQX500,
       max(return_pct) FILTER (WHERE series = 'MRB50') AS MRB50
FROM returns GROUP BY trade_date
