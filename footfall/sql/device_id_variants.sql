WITH raw AS (
  SELECT DISTINCT raw, table_name FROM (
    SELECT id AS raw, 'exposure_log' AS table_name FROM exposure_log
    UNION ALL SELECT advertiser_id, 'daily_device' FROM daily_device
    UNION ALL SELECT advertiser_id, 'polygon_event' FROM polygon_event) x
  WHERE raw IS NOT NULL),
n AS (SELECT raw, table_name, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normal_id FROM raw)
SELECT normal_id, list_sort(list_distinct(list(raw))) AS spellings, list_sort(list_distinct(list(table_name))) AS tables
FROM n WHERE normal_id <> ''
GROUP BY normal_id HAVING count(DISTINCT raw) >= 2
