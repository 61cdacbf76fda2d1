WITH per AS (SELECT d, event_id, count(*) AS n FROM polygon_event GROUP BY d, event_id HAVING count(*) >= 2)
SELECT d, count(*) AS duplicated_events, sum(n - 1) AS extra_rows FROM per GROUP BY d
