SELECT advertiser_id, list_sort(list_distinct(list(os))) AS os_values, count(*) AS sightings
FROM polygon_event WHERE advertiser_id IS NOT NULL AND os IS NOT NULL
GROUP BY advertiser_id HAVING count(DISTINCT os) >= 2
