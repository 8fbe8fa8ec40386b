-- Report figures per request using only downloads fetched at or before the
-- request's submission time, by brute force over every visible download.
WITH report AS (
  SELECT symbol FROM instruments WHERE position IS NOT NULL
), request AS (
  SELECT request_id, any_value(submitted_at) AS submitted_at,
         any_value(start_text) AS start_text, any_value(end_text) AS end_text
  FROM report_requests GROUP BY request_id
), parts AS (
  SELECT request_id, submitted_at,
         CASE WHEN regexp_full_match(start_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
           [CAST(split_part(start_text, '/', 1) AS INT), CAST(split_part(start_text, '/', 2) AS INT), CAST(split_part(start_text, '/', 3) AS INT)] END AS s,
         CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
           [CAST(split_part(end_text, '/', 1) AS INT), CAST(split_part(end_text, '/', 2) AS INT), CAST(split_part(end_text, '/', 3) AS INT)] END AS e
  FROM request
), valid AS (
  SELECT request_id, submitted_at,
         CASE WHEN s[3] >= 1 AND s[2] BETWEEN 1 AND 12 AND s[1] >= 1
                   AND s[1] <= day(last_day(make_date(s[3], s[2], 1))) THEN make_date(s[3], s[2], s[1]) END AS start_date,
         CASE WHEN e[3] >= 1 AND e[2] BETWEEN 1 AND 12 AND e[1] >= 1
                   AND e[1] <= day(last_day(make_date(e[3], e[2], 1))) THEN make_date(e[3], e[2], e[1]) END AS end_date
  FROM parts
), visible AS (
  SELECT v.request_id, q.symbol, q.trade_date,
         arg_max_null(CASE WHEN isnan(q.adj_close) THEN NULL ELSE q.adj_close END, q.fetched_at) AS price
  FROM valid v
  JOIN daily_quotes q ON q.fetched_at <= v.submitted_at
   AND q.trade_date >= v.start_date AND q.trade_date < v.end_date
  JOIN report r ON r.symbol = q.symbol
  GROUP BY v.request_id, q.symbol, q.trade_date
), calendar AS (
  SELECT DISTINCT request_id, trade_date FROM visible
), ranked AS (
  SELECT request_id, trade_date,
         count(*) OVER (PARTITION BY request_id) AS n_rows,
         row_number() OVER (PARTITION BY request_id ORDER BY trade_date DESC) AS rn
  FROM calendar
), ends AS (
  SELECT request_id, max(n_rows) AS n_rows,
         max(CASE WHEN rn = 1 THEN trade_date END) AS last_date,
         max(CASE WHEN rn = 2 THEN trade_date END) AS prev_date
  FROM ranked GROUP BY request_id
), figures AS (
  SELECT e.request_id, r.symbol, e.last_date, e.n_rows,
         coalesce(l.price, 0.0) AS price, coalesce(p.price, 0.0) AS prev_price
  FROM ends e CROSS JOIN report r
  LEFT JOIN visible l ON l.request_id = e.request_id AND l.symbol = r.symbol AND l.trade_date = e.last_date
  LEFT JOIN visible p ON p.request_id = e.request_id AND p.symbol = r.symbol AND p.trade_date = e.prev_date
), returns AS (
  SELECT request_id, symbol, last_date, n_rows,
         CASE WHEN n_rows = 1 OR prev_price = 0 THEN NULL ELSE (price / prev_price - 1) * 100 END AS return_pct
  FROM figures
)
SELECT request_id, symbol, last_date, n_rows, return_pct,
       CASE WHEN return_pct IS NULL OR isnan(return_pct) THEN 'nan%'
            ELSE regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100), '0$', '') || '%' END AS return_label
FROM returns
