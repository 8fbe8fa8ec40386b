-- Latest return and record count per report instrument from trade-derived closes.
WITH deduped AS (
  SELECT DISTINCT tick_id, symbol, ts, price, size, venue, cond FROM ticks
), report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
), closes AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_max(price, (ts, tick_id, price)) AS close, max(ts) AS last_ts
  FROM deduped WHERE price IS NOT NULL GROUP BY symbol, CAST(ts AS DATE)
), report_closes AS (
  SELECT c.* FROM closes c JOIN report r ON r.symbol = c.symbol
), calendar AS (
  SELECT DISTINCT trade_date FROM report_closes
), grid AS (
  SELECT r.symbol, c.trade_date, coalesce(x.close, 0.0) AS price
  FROM calendar c CROSS JOIN report r
  LEFT JOIN report_closes x ON x.symbol = r.symbol AND x.trade_date = c.trade_date
), lagged AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM grid
), returns AS (
  SELECT symbol, trade_date,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (price / prev - 1) * 100 END AS return_pct
  FROM lagged
), latest AS (
  SELECT symbol, max(trade_date) AS last_date, count(*) AS n_rows, arg_max_null(return_pct, trade_date) AS return_pct
  FROM returns GROUP BY symbol
)
SELECT symbol, last_date, n_rows, return_pct, CASE WHEN return_pct IS NULL OR isnan(return_pct) THEN 'nan%'
            ELSE regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100), '0$', '') || '%' END AS return_label FROM latest
