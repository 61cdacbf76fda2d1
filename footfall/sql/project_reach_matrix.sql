WITH pr AS (
  SELECT id AS project_id, coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project),
z AS (
  SELECT pr.project_id, p.id AS place_id, p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
w AS (
  SELECT * FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
v AS (SELECT DISTINCT zp.project_id, w.advertiser_id, w.os
      FROM w JOIN (SELECT DISTINCT project_id, polygon_id FROM z) zp ON w.polygon_id = zp.polygon_id),
zc AS (SELECT project_id, count(*) AS zones FROM z GROUP BY project_id),
vc AS (SELECT project_id, count(*) AS visitors FROM v GROUP BY project_id),
cc AS (SELECT project_id, count(DISTINCT advertiser_id) AS converted FROM v WHERE advertiser_id IN (SELECT id FROM e) GROUP BY project_id)
SELECT p.id AS project_id, coalesce(zc.zones, 0) AS zones, coalesce(vc.visitors, 0) AS visitors,
       coalesce(cc.converted, 0) AS converted
FROM (SELECT DISTINCT id FROM project) p
LEFT JOIN zc ON zc.project_id = p.id LEFT JOIN vc ON vc.project_id = p.id LEFT JOIN cc ON cc.project_id = p.id
