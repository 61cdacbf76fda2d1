WITH ev AS (SELECT event_id, any_value(created_on) AS created_on, any_value(d) AS d FROM polygon_event GROUP BY event_id),
l AS (SELECT CAST(date_diff('day', CAST(created_on AS DATE), strptime(d, '%Y%m%d')::DATE) AS INTEGER) AS lag_days FROM ev)
SELECT lag_days, count(*) AS events, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM l GROUP BY lag_days
