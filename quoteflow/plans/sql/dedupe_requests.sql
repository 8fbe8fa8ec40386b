-- One row per request id, texts as typed.
SELECT request_id, any_value(submitted_at) AS submitted_at, any_value(start_text) AS start_text,
       any_value(end_text) AS end_text, any_value(recipient) AS recipient
FROM report_requests GROUP BY request_id
