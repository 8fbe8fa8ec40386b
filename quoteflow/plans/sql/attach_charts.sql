-- Each accepted request's chart attachments in instrument order.
WITH request AS (
  SELECT request_id, any_value(submitted_at) AS submitted_at, any_value(start_text) AS start_text,
         any_value(end_text) AS end_text, any_value(recipient) AS recipient
  FROM report_requests GROUP BY request_id
), parts AS (
  SELECT request_id, submitted_at, recipient,
         CASE WHEN regexp_full_match(start_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
           [CAST(split_part(start_text, '/', 1) AS INT), CAST(split_part(start_text, '/', 2) AS INT), CAST(split_part(start_text, '/', 3) AS INT)] END AS s,
         CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
           [CAST(split_part(end_text, '/', 1) AS INT), CAST(split_part(end_text, '/', 2) AS INT), CAST(split_part(end_text, '/', 3) AS INT)] END AS e
  FROM request
), parsed AS (
  SELECT request_id, submitted_at, recipient,
         CASE WHEN s[3] >= 1 AND s[2] BETWEEN 1 AND 12 AND s[1] >= 1
                   AND s[1] <= day(last_day(make_date(s[3], s[2], 1))) THEN make_date(s[3], s[2], s[1]) END AS start_date,
         CASE WHEN e[3] >= 1 AND e[2] BETWEEN 1 AND 12 AND e[1] >= 1
                   AND e[1] <= day(last_day(make_date(e[3], e[2], 1))) THEN make_date(e[3], e[2], e[1]) END AS end_date
  FROM parts
), report AS (
  SELECT symbol, series, display_name, position FROM instruments WHERE position IS NOT NULL
), current_quote AS (
  SELECT q.symbol, q.trade_date,
         arg_max_null(CASE WHEN isnan(q.adj_close) THEN NULL ELSE q.adj_close END, q.fetched_at) AS price
  FROM daily_quotes q JOIN report r ON q.symbol = r.symbol
  GROUP BY q.symbol, q.trade_date
), all_dates AS (
  SELECT DISTINCT trade_date FROM current_quote
), aligned AS (
  SELECT r.symbol, c.trade_date, q.price
  FROM all_dates c CROSS JOIN report r
  LEFT JOIN current_quote q ON q.symbol = r.symbol AND q.trade_date = c.trade_date
), calendar AS (
  SELECT trade_date FROM all_dates
), grid AS (
  SELECT symbol, trade_date, coalesce(price, 0.0) AS price FROM aligned
), request_points AS (
  SELECT v.request_id, g.symbol, g.trade_date,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (g.price / prev - 1) * 100 END AS return_pct
  FROM (SELECT v.request_id, g.symbol, g.trade_date, g.price,
               lag(g.price) OVER (PARTITION BY v.request_id, g.symbol ORDER BY g.trade_date) AS prev
        FROM parsed v JOIN grid g ON g.trade_date >= v.start_date AND g.trade_date < v.end_date) AS g
  JOIN parsed v ON v.request_id = g.request_id
), request_charts AS (
  SELECT p.request_id, p.symbol, r.series AS title, r.position,
         list({'trade_date': p.trade_date, 'return_pct': p.return_pct} ORDER BY p.trade_date) AS points
  FROM request_points p JOIN report r ON r.symbol = p.symbol
  GROUP BY p.request_id, p.symbol, r.series, r.position
)
SELECT request_id,
       list({'name': title || '.json', 'n_points': CAST(len(points) AS INT)} ORDER BY position, symbol) AS attachments
FROM request_charts GROUP BY request_id
