-- Typed day/month/year texts as dates, bad_date when either is unreadable.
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
)
SELECT request_id, start_date, end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date' END AS error
FROM parsed
