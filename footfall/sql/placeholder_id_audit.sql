WITH r AS (
  SELECT 'exposure_log' AS table_name, strftime(CAST("timestamp" AS TIMESTAMP), '%Y-%m') AS month,
         id = '00000000-0000-0000-0000-000000000000' AS ph FROM exposure_log
  UNION ALL
  SELECT 'daily_device', printf('%04d-%02d', year, month), advertiser_id = '00000000-0000-0000-0000-000000000000' FROM daily_device
  UNION ALL
  SELECT 'polygon_event', substr(d, 1, 4) || '-' || substr(d, 5, 2), advertiser_id = '00000000-0000-0000-0000-000000000000' FROM polygon_event
  UNION ALL
  SELECT 'household_edge', NULL, maid = '00000000-0000-0000-0000-000000000000' OR other_maid = '00000000-0000-0000-0000-000000000000' FROM household_edge)
SELECT table_name, month, count(*) AS rows, count(*) FILTER (WHERE ph) AS placeholder_rows,
       CAST(count(*) FILTER (WHERE ph) AS DOUBLE) / count(*) AS share
FROM r GROUP BY table_name, month
