-- Each report instrument's date-ordered daily returns on the zero-filled calendar.
WITH report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
), current_quote AS (
  SELECT q.symbol, q.trade_date,
         arg_max_null(CASE WHEN isnan(q.adj_close) THEN NULL ELSE q.adj_close END, q.fetched_at) AS price
  FROM daily_quotes q JOIN report r ON q.symbol = r.symbol
  GROUP BY q.symbol, q.trade_date
), all_dates AS (
  SELECT DISTINCT trade_date FROM current_quote
), aligned AS (
  SELECT r.symbol, c.trade_date, q.price
  FROM all_dates c CROSS JOIN report r
  LEFT JOIN current_quote q ON q.symbol = r.symbol AND q.trade_date = c.trade_date
), calendar AS (
  SELECT trade_date FROM all_dates
), grid AS (
  SELECT symbol, trade_date, coalesce(price, 0.0) AS price FROM aligned
), returns AS (
  SELECT symbol, trade_date,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct
  FROM (SELECT symbol, trade_date, price, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM grid)
)
SELECT r.symbol, r.series AS title,
       list({'trade_date': x.trade_date, 'return_pct': x.return_pct} ORDER BY x.trade_date) AS points
FROM returns x JOIN report r ON r.symbol = x.symbol
GROUP BY r.symbol, r.series
