-- Per-symbol validation counts of the landed bars.
WITH current_quote AS (
  SELECT symbol, trade_date,
         arg_max_null(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END, fetched_at) AS price,
         max(fetched_at) AS fetched_at
  FROM daily_quotes
  GROUP BY symbol, trade_date
), per_date AS (
  SELECT symbol, trade_date, count(*) AS n, count(DISTINCT fetched_at) AS v
  FROM daily_quotes GROUP BY symbol, trade_date
)
SELECT d.symbol,
       d.symbol IN (SELECT symbol FROM instruments) AS known,
       sum(d.n) AS n_rows, count(*) AS n_dates, sum(d.n) - sum(d.v) AS n_repeats,
       count(*) FILTER (WHERE d.v >= 2) AS n_revised_dates,
       count(*) FILTER (WHERE q.price IS NULL) AS n_missing,
       count(*) FILTER (WHERE q.price <= 0) AS n_nonpositive,
       min(d.trade_date) AS first_date, max(d.trade_date) AS last_date
FROM per_date d JOIN current_quote q ON q.symbol = d.symbol AND q.trade_date = d.trade_date
GROUP BY d.symbol
