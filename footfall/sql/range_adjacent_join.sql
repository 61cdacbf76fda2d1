SELECT a.project_id, a.request_id AS request_a, b.request_id AS request_b,
       (b.date_from = a.date_to + INTERVAL 1 DAY) AS a_first
FROM report_request a JOIN report_request b
  ON a.project_id = b.project_id AND a.request_id < b.request_id
WHERE b.date_from = a.date_to + INTERVAL 1 DAY OR a.date_from = b.date_to + INTERVAL 1 DAY
