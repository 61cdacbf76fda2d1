WITH rows AS (SELECT DISTINCT "timestamp", id, type, guid FROM exposure_log WHERE contains(guid, '{tag}'))
SELECT id, count(*) AS impressions, CAST(min("timestamp") AS TIMESTAMP) AS first_seen,
       CAST(max("timestamp") AS TIMESTAMP) AS last_seen
FROM rows GROUP BY id
