SELECT advertiser_id, os, app_id, event_count, countries, year, month, day
FROM daily_device WHERE year = {panel_year}
