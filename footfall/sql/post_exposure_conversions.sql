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
fe AS (SELECT id, min("timestamp") AS first_exposure FROM exposure_log
       WHERE contains(guid, '{tag}') AND id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY id),
v AS (SELECT advertiser_id AS id, created_on FROM w WHERE polygon_id IN (SELECT polygon_id FROM z))
SELECT fe.id, CAST(fe.first_exposure AS TIMESTAMP) AS first_exposure, CAST(min(v.created_on) AS TIMESTAMP) AS first_visit
FROM fe JOIN v ON fe.id = v.id AND v.created_on >= fe.first_exposure
GROUP BY fe.id, fe.first_exposure
