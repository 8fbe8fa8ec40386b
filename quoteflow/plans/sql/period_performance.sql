-- Every request joined with each date of its period on which all report instruments have a price.
WITH current AS (
  SELECT symbol, trade_date, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM (SELECT symbol, trade_date, arg_max(struct_pack(p := adj_close), fetched_at).p AS price FROM daily_quotes GROUP BY ALL)
), report AS (SELECT symbol FROM instruments WHERE position IS NOT NULL
), priced AS (SELECT c.* FROM current c JOIN report USING (symbol) WHERE price IS NOT NULL
), panel AS (
  SELECT * FROM priced WHERE trade_date IN (SELECT trade_date FROM priced GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM report))
), typed AS (
  SELECT DISTINCT request_id, start_text, end_text FROM report_requests
  WHERE regexp_full_match(start_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(end_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
), requests AS (
  SELECT request_id, CAST(try_strptime(start_text, '%d/%m/%Y') AS DATE) AS s, CAST(try_strptime(end_text, '%d/%m/%Y') AS DATE) AS e FROM typed
  WHERE right(start_text, 4) <> '0000' AND right(end_text, 4) <> '0000'
), days AS (
  SELECT request_id, symbol, trade_date, price, lag(price) OVER w AS prev, max(price) OVER w AS high
  FROM requests JOIN panel ON trade_date >= s AND trade_date < e
  WINDOW w AS (PARTITION BY request_id, symbol ORDER BY trade_date)
)
SELECT request_id, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_rows,
       (arg_max(price, trade_date) / nullif(arg_min(price, trade_date), 0) - 1) * 100 AS total_return_pct,
       stddev_samp((price / nullif(prev, 0) - 1) * 100) AS volatility_pct,
       min((price / CASE WHEN high > 0 THEN high END - 1) * 100) AS max_drawdown_pct
FROM days GROUP BY request_id, symbol
