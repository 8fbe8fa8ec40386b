-- Each symbol's last trade by trade time.
WITH deduped AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size, venue, cond FROM ticks
)
SELECT symbol, max(ts) AS last_ts, arg_max(price, (ts, tick_id, price)) AS price
FROM deduped WHERE price IS NOT NULL GROUP BY symbol
