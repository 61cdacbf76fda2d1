WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.id AS place_id, p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
v AS (
  SELECT DISTINCT advertiser_id, os FROM polygon_event
  WHERE polygon_id IN (SELECT polygon_id FROM z)
    AND d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}')),
c AS (SELECT id FROM e WHERE id IN (SELECT advertiser_id FROM v)),
vis AS (SELECT DISTINCT advertiser_id AS id FROM v WHERE advertiser_id IS NOT NULL)
SELECT h.maid AS id, count(DISTINCT h.other_maid) AS visiting_housemates
FROM household_edge h
WHERE h.maid IN (SELECT id FROM e WHERE id IS NOT NULL)
  AND h.maid NOT IN (SELECT id FROM vis)
  AND h.other_maid IN (SELECT id FROM vis)
GROUP BY h.maid
