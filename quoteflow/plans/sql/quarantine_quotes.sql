-- Current quotes failing a check, with the first failing reason.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
), checked AS (
  SELECT symbol, trade_date,
         CASE WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown_symbol'
              WHEN price IS NULL THEN 'missing_price'
              WHEN price <= 0 THEN 'nonpositive_price' END AS reason
  FROM current_quote
)
SELECT symbol, trade_date, reason FROM checked WHERE reason IS NOT NULL
