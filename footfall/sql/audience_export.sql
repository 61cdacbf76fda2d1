WITH e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}')),
m AS (SELECT id FROM e WHERE id IN (SELECT advertiser_id FROM daily_device WHERE year = {panel_year})),
pr AS (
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
c AS (SELECT id FROM e WHERE id IN (SELECT advertiser_id FROM v)),
hm AS (SELECT id FROM m UNION SELECT other_maid FROM household_edge WHERE maid IN (SELECT id FROM m)),
hc AS (SELECT id FROM c UNION SELECT other_maid FROM household_edge WHERE maid IN (SELECT id FROM c))
SELECT 'exposed' AS audience, id FROM e
UNION ALL SELECT 'matched', id FROM m
UNION ALL SELECT 'matched_household', id FROM hm
UNION ALL SELECT 'converted', id FROM c
UNION ALL SELECT 'converted_household', id FROM hc
