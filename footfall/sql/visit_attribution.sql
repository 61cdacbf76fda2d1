WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
visits AS (
  SELECT advertiser_id AS id, CAST(created_on AS DATE) AS day, min(created_on) AS visited FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')
    AND polygon_id IN (SELECT polygon_id FROM z) AND advertiser_id IS NOT NULL AND created_on IS NOT NULL
  GROUP BY ALL),
touches AS (
  SELECT DISTINCT *, regexp_extract(guid, '^px-([^-]+)-', 1) AS campaign FROM exposure_log
  WHERE regexp_extract(guid, '^px-([^-]+)-', 1) <> ''),
met AS (
  SELECT v.id, v.day, t.campaign, t.timestamp AS at,
         row_number() OVER (PARTITION BY v.id, v.day ORDER BY t.timestamp, t.campaign) AS from_first,
         row_number() OVER (PARTITION BY v.id, v.day ORDER BY t.timestamp DESC, t.campaign) AS from_last,
         1.0::DOUBLE / count(*) OVER (PARTITION BY v.id, v.day) AS part
  FROM visits v JOIN touches t ON v.id = t.id AND t.timestamp BETWEEN v.visited - INTERVAL 720 HOURS AND v.visited)
SELECT campaign, count(DISTINCT (id, day)) AS visits, count(*) FILTER (WHERE from_first = 1) AS first_touch,
       count(*) FILTER (WHERE from_last = 1) AS last_touch, sum(part) AS linear
FROM met GROUP BY campaign
