-- One addressed report per accepted request with its figures and period.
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
), span_parts AS (
  SELECT request_id, start_date AS s, end_date AS e,
         (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) AS m0
  FROM parsed WHERE start_date IS NOT NULL AND end_date IS NOT NULL
), span_months AS (
  SELECT request_id, s, e,
         CASE WHEN e >= s AND CAST(s + to_months(m0) AS DATE) > e THEN m0 - 1
              WHEN e < s AND CAST(s + to_months(m0) AS DATE) < e THEN m0 + 1
              ELSE m0 END AS m
  FROM span_parts
), spans AS (
  SELECT request_id,
         CAST(CASE WHEN m >= 0 THEN m // 12 ELSE -((-m) // 12) END AS INT) AS years,
         CAST(m - 12 * CASE WHEN m >= 0 THEN m // 12 ELSE -((-m) // 12) END AS INT) AS months,
         CAST(e - CAST(s + to_months(m) AS DATE) AS INT) AS days
  FROM span_months
), span_text AS (
  SELECT request_id, CAST(years AS VARCHAR) || ' anos, ' || CAST(months AS VARCHAR) || ' meses, e '
                     || CAST(days AS VARCHAR) || ' dias' AS label
  FROM spans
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
), span AS (
  SELECT v.request_id, count(*) AS n_rows, max(c.trade_date) AS last_date
  FROM parsed v JOIN calendar c ON c.trade_date >= v.start_date AND c.trade_date < v.end_date
  GROUP BY v.request_id
), bounds AS (
  SELECT s.*, (SELECT max(trade_date) FROM calendar c WHERE c.trade_date < s.last_date) AS prev_date
  FROM span s
), figures AS (
  SELECT b.request_id, g.symbol, b.last_date, b.n_rows,
         CASE WHEN b.n_rows = 1 OR p.price = 0 THEN NULL ELSE (g.price / p.price - 1) * 100 END AS return_pct
  FROM bounds b
  JOIN grid g ON g.trade_date = b.last_date
  LEFT JOIN grid p ON p.trade_date = b.prev_date AND p.symbol = g.symbol
), summaries AS (
  SELECT request_id, symbol, last_date, n_rows, return_pct, CASE WHEN return_pct IS NULL OR isnan(return_pct) THEN 'nan%'
            ELSE regexp_replace(printf('%.2f', round_even(return_pct * 100, 0) / 100), '0$', '') || '%' END AS return_label FROM figures
), messages AS (
  SELECT s.request_id, 'Market report' AS subject, 'Hello, here is your market report:' || chr(10)
         || string_agg('* ' || r.display_name || ' (' || s.symbol || ') returned ' || s.return_label || '.', chr(10) ORDER BY r.position, s.symbol)
         || chr(10) || '* ' || CAST(max(s.n_rows) AS VARCHAR) || ' records found.'
         || chr(10) || 'Attached is the performance of the assets over the last ' || max(t.label) || '.'
         || chr(10) || 'Regards,' AS body
  FROM summaries s JOIN report r ON r.symbol = s.symbol JOIN span_text t ON t.request_id = s.request_id
  GROUP BY s.request_id
)
SELECT m.request_id, p.recipient, p.start_date, p.end_date, b.n_rows, t.label AS span_label, m.subject, m.body
FROM messages m JOIN parsed p ON p.request_id = m.request_id
JOIN span b ON b.request_id = m.request_id
JOIN span_text t ON t.request_id = m.request_id
