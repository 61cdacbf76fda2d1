SELECT CAST(created_on AS TIMESTAMP) AS created_on, polygon_id, app_id, event_id, geohash,
       advertiser_id, os, type_id, age, gps_accuracy, d
FROM polygon_event
WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')
