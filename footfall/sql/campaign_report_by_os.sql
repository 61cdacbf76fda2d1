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
py AS (SELECT * FROM daily_device WHERE year = {panel_year}),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
m AS (SELECT id FROM e WHERE id IN (SELECT advertiser_id FROM py)),
c AS (SELECT id FROM e WHERE id IN (SELECT advertiser_id FROM w WHERE polygon_id IN (SELECT polygon_id FROM z))),
codes AS (
  SELECT advertiser_id AS id, os FROM py WHERE os IN (0, 1)
  UNION
  SELECT advertiser_id AS id, os FROM w WHERE os IN (0, 1)),
attributed AS (
  SELECT e.id, CASE codes.os WHEN 0 THEN 'ios' WHEN 1 THEN 'android' ELSE 'unknown' END AS os
  FROM e LEFT JOIN codes ON codes.id = e.id),
labels AS (SELECT unnest(['ios', 'android', 'unknown']) AS os)
SELECT labels.os,
       count(a.id) AS exposed,
       count(a.id) FILTER (WHERE a.id IN (SELECT id FROM m)) AS matched,
       count(a.id) FILTER (WHERE a.id IN (SELECT id FROM c)) AS converted
FROM labels LEFT JOIN attributed a ON a.os = labels.os
GROUP BY labels.os
