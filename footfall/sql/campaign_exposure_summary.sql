SELECT guid, count(*) AS impressions,
       count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS devices,
       count(*) FILTER (WHERE id = '00000000-0000-0000-0000-000000000000') AS placeholder_impressions,
       CAST(min("timestamp") AS TIMESTAMP) AS first_seen, CAST(max("timestamp") AS TIMESTAMP) AS last_seen
FROM exposure_log WHERE guid IS NOT NULL GROUP BY guid
