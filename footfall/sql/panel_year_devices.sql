SELECT DISTINCT advertiser_id FROM daily_device
WHERE year = {panel_year} AND advertiser_id IS NOT NULL
