SELECT DISTINCT e.id
FROM exposure_log e
WHERE contains(e.guid, '{tag}')
  AND e.id IN (SELECT advertiser_id FROM daily_device WHERE year = {panel_year})
