WITH pr AS (
  SELECT id AS project_id, coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project)
SELECT pr.project_id, p.id AS place_id, p.polygon_id, p.chain_id, p.country
FROM place p, pr
WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
  AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
  AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))
