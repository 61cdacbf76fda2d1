WITH held AS (
  SELECT DISTINCT regexp_extract(guid, '^px-([^-]+)-', 1) AS campaign, id FROM exposure_log
  WHERE regexp_extract(guid, '^px-([^-]+)-', 1) <> '' AND id IS NOT NULL),
sizes AS (SELECT campaign, count(*) AS devices FROM held GROUP BY campaign)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, any_value(sa.devices) AS devices_a,
       any_value(sb.devices) AS devices_b, count(*) AS shared
FROM held a JOIN held b ON a.id = b.id AND a.campaign < b.campaign
JOIN sizes sa ON sa.campaign = a.campaign JOIN sizes sb ON sb.campaign = b.campaign
GROUP BY a.campaign, b.campaign
