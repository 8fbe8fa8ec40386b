-- Holidays and missed downloads per exchange and year, by pairing every listed instrument with every weekday.
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS d FROM daily_quotes)
  WHERE isodow(d) <= 5
), pairs AS (
  SELECT i.exchange, d.day, q.symbol IS NOT NULL AS quoted
  FROM (SELECT DISTINCT symbol, exchange, listed_on, delisted_on FROM instruments) i
  JOIN days d ON d.day >= coalesce(i.listed_on, d.day) AND d.day <= coalesce(i.delisted_on, d.day)
  LEFT JOIN (SELECT DISTINCT symbol, trade_date FROM daily_quotes) q ON q.symbol = i.symbol AND q.trade_date = d.day
), daily AS (
  SELECT exchange, day, count(*) AS listed, count(*) FILTER (quoted) AS quoted FROM pairs GROUP BY exchange, day
)
SELECT exchange, CAST(year(day) AS INT) AS year, count(*) AS n_days,
       coalesce(list(day ORDER BY day) FILTER (quoted = 0), []) AS closed_dates,
       coalesce(list(day ORDER BY day) FILTER (quoted > 0 AND quoted < listed), []) AS incomplete_dates,
       CAST(coalesce(sum(listed - quoted) FILTER (quoted > 0), 0) AS BIGINT) AS n_missing
FROM daily GROUP BY exchange, year(day)
