WITH p AS (
  SELECT DISTINCT advertiser_id AS id, CAST(date_trunc('week', TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS DATE) AS week_start
  FROM daily_device WHERE advertiser_id IS NOT NULL AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL),
panel AS (SELECT week_start, count(*) AS panel FROM p GROUP BY week_start),
v AS (
  SELECT chain_id, week_start, count(DISTINCT id) AS visitors
  FROM (SELECT advertiser_id AS id, polygon_id, CAST(date_trunc('week', CAST(created_on AS TIMESTAMP)) AS DATE) AS week_start FROM polygon_event)
  JOIN p USING (id, week_start) JOIN place USING (polygon_id) GROUP BY ALL),
s AS (
  SELECT c.chain_id, w.week_start, coalesce(v.visitors, 0) AS visitors, w.panel, coalesce(v.visitors, 0) / w.panel AS share
  FROM (SELECT DISTINCT chain_id FROM place WHERE chain_id IS NOT NULL) c CROSS JOIN panel w
  LEFT JOIN v ON v.chain_id = c.chain_id AND v.week_start = w.week_start)
SELECT s.*, s.share / nullif(b.share, 0) AS change
FROM s LEFT JOIN s b ON b.chain_id = s.chain_id AND b.week_start = s.week_start - 7
