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
h0 AS (SELECT id, 0 AS hop FROM c),
l AS (SELECT DISTINCT maid, other_maid FROM household_edge WHERE maid IS NOT NULL AND other_maid IS NOT NULL),
h1 AS (SELECT DISTINCT l.other_maid AS id, 1 AS hop FROM l JOIN h0 ON l.maid = h0.id
       WHERE l.other_maid NOT IN (SELECT id FROM h0)),
h2 AS (SELECT DISTINCT l.other_maid AS id, 2 AS hop FROM l JOIN h1 ON l.maid = h1.id
       WHERE l.other_maid NOT IN (SELECT id FROM h0) AND l.other_maid NOT IN (SELECT id FROM h1))
SELECT id, CAST(hop AS INTEGER) AS hop FROM h0 UNION ALL SELECT id, hop FROM h1 UNION ALL SELECT id, hop FROM h2
