WITH r AS (
  SELECT q.*, q.project_id IN (SELECT id FROM project) AS known,
         row_number() OVER (PARTITION BY org_id, guid_tag, project_id, date_from, date_to, include_households
                            ORDER BY request_id) AS rk
  FROM report_request q),
x AS (
  SELECT request_id, list_sort(list_filter([
           CASE WHEN NOT coalesce(known, false) THEN 'unknown_project' END,
           CASE WHEN guid_tag IS NULL THEN 'null_tag' END,
           CASE WHEN guid_tag = '' THEN 'empty_tag' END,
           CASE WHEN date_to < date_from THEN 'reversed_window' END,
           CASE WHEN rk > 1 THEN 'resubmitted' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT request_id, reasons FROM x WHERE len(reasons) > 0
