-- Daily bars after the whole trade stream, late trades included.
WITH deduped AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size FROM ticks
), trades AS (
  SELECT tick_id, symbol, ts, price, size FROM deduped WHERE price IS NOT NULL
), bars AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date,
         arg_min(price, (ts, tick_id, price)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, tick_id, price)) AS close, sum(size) AS volume, count(DISTINCT tick_id) AS n_trades
  FROM trades GROUP BY symbol, CAST(ts AS DATE)
)
SELECT symbol, trade_date, open, high, low, close, CAST(volume AS BIGINT) AS volume, n_trades FROM bars
