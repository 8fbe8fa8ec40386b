-- Every listed instrument paired with each open day of its exchange; lacking days between priced ones are one range.
WITH current AS (
  SELECT symbol, trade_date, arg_max(struct_pack(p := adj_close), fetched_at).p AS price FROM daily_quotes GROUP BY ALL
), days AS (
  SELECT CAST(d AS DATE) AS day FROM (SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS d FROM daily_quotes)
  WHERE isodow(d) <= 5
), pairs AS (
  SELECT i.symbol, i.exchange, d.day, c.symbol IS NOT NULL AS quoted, c.price IS NOT NULL AND NOT isnan(c.price) AS priced
  FROM instruments i JOIN days d ON d.day >= coalesce(i.listed_on, d.day) AND d.day <= coalesce(i.delisted_on, d.day)
  LEFT JOIN current c ON c.symbol = i.symbol AND c.trade_date = d.day
), open_pairs AS (SELECT *, bool_or(quoted) OVER (PARTITION BY exchange, day) AS is_open FROM pairs
), numbered AS (
  SELECT *, count(*) FILTER (priced) OVER (PARTITION BY symbol ORDER BY day) AS run FROM open_pairs WHERE is_open
)
SELECT symbol, min(day) AS start_date, CAST(max(day) + 1 AS DATE) AS end_date, count(*) AS n_days FROM numbered WHERE NOT priced GROUP BY symbol, run
