WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.id AS place_id, p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL)
SELECT advertiser_id AS id, count(DISTINCT d) AS visit_days, min(d) AS first_d, max(d) AS last_d
FROM polygon_event
WHERE polygon_id IN (SELECT polygon_id FROM z) AND advertiser_id IN (SELECT id FROM e)
  AND d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')
GROUP BY advertiser_id
