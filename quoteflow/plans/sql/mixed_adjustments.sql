-- Quotes whose adjusted share of the close is lower than on the preceding usable date.
WITH newest AS (
  SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, fetched_at, close, adj_close
  FROM daily_quotes ORDER BY symbol, trade_date, fetched_at DESC
), usable AS (
  SELECT symbol, trade_date, fetched_at, adj_close / close AS factor
  FROM newest WHERE close > 0 AND adj_close > 0 AND NOT isnan(close) AND NOT isnan(adj_close)
), pairs AS (
  SELECT *, lag(trade_date) OVER w AS previous_date, lag(fetched_at) OVER w AS previous_fetched_at, lag(factor) OVER w AS previous_factor
  FROM usable WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, previous_date, fetched_at, previous_fetched_at, (factor / previous_factor - 1) * 100 AS distortion_pct
FROM pairs WHERE factor < 0.9999 * previous_factor
