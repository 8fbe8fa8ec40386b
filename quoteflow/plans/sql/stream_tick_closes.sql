-- Daily closes after the whole trade stream, late trades included.
WITH deduped AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size, venue, cond FROM ticks
), closes AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_max(price, (ts, tick_id, price)) AS close, max(ts) AS last_ts
  FROM deduped WHERE price IS NOT NULL GROUP BY symbol, CAST(ts AS DATE)
)
SELECT symbol, trade_date, close, last_ts FROM closes
