SELECT CAST(any_value(created_on) AS TIMESTAMP) AS created_on, any_value(polygon_id) AS polygon_id,
       any_value(app_id) AS app_id, event_id, any_value(geohash) AS geohash,
       any_value(advertiser_id) AS advertiser_id, any_value(os) AS os, any_value(type_id) AS type_id,
       any_value(age) AS age, any_value(gps_accuracy) AS gps_accuracy, any_value(d) AS d
FROM polygon_event
GROUP BY event_id
