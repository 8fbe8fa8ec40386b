-- Daily returns of trade-derived closes per symbol.
WITH deduped AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size, venue, cond FROM ticks
), closes AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_max(price, (ts, tick_id, price)) AS close, max(ts) AS last_ts
  FROM deduped WHERE price IS NOT NULL GROUP BY symbol, CAST(ts AS DATE)
), lagged AS (
  SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM closes
)
SELECT symbol, trade_date, close,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (close / prev - 1) * 100 END AS return_pct
FROM lagged
