SELECT a.project_id, a.request_id AS request_a, b.request_id AS request_b,
       CAST(date_diff('day', greatest(a.date_from, b.date_from), least(a.date_to, b.date_to)) + 1 AS INTEGER) AS overlap_days
FROM report_request a JOIN report_request b
  ON a.project_id = b.project_id AND a.request_id < b.request_id
WHERE a.date_from <= a.date_to AND b.date_from <= b.date_to
  AND a.date_from <= b.date_to AND b.date_from <= a.date_to
