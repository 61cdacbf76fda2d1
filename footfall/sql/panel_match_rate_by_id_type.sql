WITH t AS (SELECT DISTINCT coalesce(upper(type), 'UNKNOWN') AS id_type, id FROM exposure_log
           WHERE contains(guid, '{tag}') AND id IS NOT NULL),
p AS (SELECT DISTINCT advertiser_id FROM daily_device WHERE year = {panel_year} AND advertiser_id IS NOT NULL)
SELECT id_type, count(*) AS exposed,
       count(*) FILTER (WHERE id IN (SELECT advertiser_id FROM p)) AS matched,
       CAST(count(*) FILTER (WHERE id IN (SELECT advertiser_id FROM p)) AS DOUBLE) / count(*) AS rate
FROM t GROUP BY id_type
