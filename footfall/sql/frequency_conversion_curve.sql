WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.id AS place_id, p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
w AS (
  SELECT * FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
c AS (SELECT DISTINCT advertiser_id AS id FROM w WHERE polygon_id IN (SELECT polygon_id FROM z)),
rows AS (SELECT DISTINCT "timestamp", id, type, guid FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
f AS (SELECT id, count(*) AS n FROM rows GROUP BY id)
SELECT CASE WHEN n >= 11 THEN '11+' WHEN n >= 6 THEN '6-10' ELSE CAST(n AS VARCHAR) END AS bucket,
       count(*) AS devices,
       count(*) FILTER (WHERE id IN (SELECT id FROM c)) AS converted,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM c)) AS DOUBLE) / count(*) AS rate
FROM f GROUP BY 1
