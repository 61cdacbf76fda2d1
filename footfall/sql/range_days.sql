SELECT request_id, CAST(unnest(generate_series(date_from, date_to, INTERVAL 1 DAY)) AS DATE) AS day
FROM report_request WHERE date_from <= date_to
