-- A daily index of each exchange: the average return of its equities, compounded from 100.
WITH current_quote AS (
  SELECT symbol, trade_date, arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price
  FROM daily_quotes GROUP BY symbol, trade_date
), member AS (
  SELECT i.exchange, q.trade_date, q.price / lag(q.price) OVER (PARTITION BY q.symbol ORDER BY q.trade_date) AS ratio
  FROM current_quote q JOIN instruments i USING (symbol) WHERE q.price > 0 AND i.asset_class = 'equity'
), daily AS (
  SELECT exchange, trade_date, count(*) AS n_members, avg((ratio - 1) * 100) AS return_pct,
         count(*) FILTER (ratio > 1) AS n_up, count(*) FILTER (ratio < 1) AS n_down
  FROM member WHERE ratio IS NOT NULL GROUP BY exchange, trade_date
)
SELECT *, 100 * exp(sum(ln(1 + return_pct / 100)) OVER (PARTITION BY exchange ORDER BY trade_date)) AS index_level FROM daily
