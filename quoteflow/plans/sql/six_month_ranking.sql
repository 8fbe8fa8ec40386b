-- Instruments of each exchange ranked by their return since the month six months earlier.
WITH current_quote AS (
  SELECT symbol, trade_date, arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price
  FROM daily_quotes GROUP BY symbol, trade_date
), monthly AS (
  SELECT i.exchange, symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
         max(trade_date) AS last_date, arg_max(price, trade_date) AS price
  FROM current_quote JOIN instruments i USING (symbol) WHERE price > 0 GROUP BY ALL
), moved AS (
  SELECT b.exchange, b.month, b.symbol, a.last_date AS start_date, b.last_date AS end_date, (b.price / a.price - 1) * 100 AS return_pct
  FROM monthly a JOIN monthly b ON a.symbol = b.symbol AND b.month = a.month + INTERVAL 6 MONTH
)
SELECT *, rank() OVER (PARTITION BY exchange, month ORDER BY return_pct DESC) AS rank,
       count(*) OVER (PARTITION BY exchange, month) AS n_ranked
FROM moved
