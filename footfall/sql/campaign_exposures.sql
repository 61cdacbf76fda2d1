SELECT CAST("timestamp" AS TIMESTAMP) AS "timestamp", id, type, guid
FROM exposure_log
WHERE contains(guid, '{tag}')
