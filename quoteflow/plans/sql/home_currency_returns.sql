-- Prices in US dollars joined with the latest earlier exchange rate.
WITH sound AS (
  SELECT symbol, trade_date, price, currency
  FROM (SELECT symbol, trade_date, arg_max(struct_pack(p := adj_close), fetched_at).p AS price FROM daily_quotes GROUP BY ALL) JOIN instruments USING (symbol)
  WHERE price > 0 AND NOT isnan(price)
), rates AS (SELECT trade_date AS rate_date, price AS rate FROM sound WHERE symbol = 'NVL=X'
), converted AS (
  SELECT symbol, trade_date, price, rate_date, rate, price * rate AS home_price
  FROM (SELECT * FROM sound WHERE currency = 'USD') q ASOF JOIN rates r ON q.trade_date >= r.rate_date
)
SELECT *, (home_price / lag(home_price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1) * 100 AS return_pct FROM converted
