WITH once AS (
  SELECT DISTINCT advertiser_id, polygon_id, created_on, event_id FROM polygon_event
  WHERE advertiser_id IS NOT NULL AND polygon_id IS NOT NULL AND created_on IS NOT NULL),
marked AS (
  SELECT *, coalesce(epoch_us(created_on) - epoch_us(lag(created_on) OVER w) <= 30 * 60 * 1000000, false) AS goes_on
  FROM once WINDOW w AS (PARTITION BY advertiser_id, polygon_id ORDER BY created_on, event_id)),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (
    PARTITION BY advertiser_id, polygon_id ORDER BY created_on, event_id ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT advertiser_id, polygon_id, min(created_on) AS visit_start, max(created_on) AS visit_end, count(*) AS sightings,
       (epoch_us(max(created_on)) - epoch_us(min(created_on))) // 1000000 AS dwell_seconds
FROM runs GROUP BY advertiser_id, polygon_id, run
