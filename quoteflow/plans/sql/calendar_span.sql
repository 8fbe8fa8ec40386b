-- Whole years, months and days of each readable request period.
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
)
SELECT request_id, years, months, days FROM spans
