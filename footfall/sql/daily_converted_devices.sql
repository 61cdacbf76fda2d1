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
seen AS (SELECT DISTINCT d, advertiser_id FROM w
         WHERE polygon_id IN (SELECT polygon_id FROM z)),
firsts AS (SELECT advertiser_id, min(d) AS d FROM seen WHERE advertiser_id IN (SELECT id FROM e) GROUP BY advertiser_id)
SELECT s.d, count(s.advertiser_id) AS visitors,
       count(*) FILTER (WHERE s.advertiser_id IN (SELECT id FROM e)) AS converted,
       (SELECT count(*) FROM firsts f WHERE f.d = s.d) AS new_converted
FROM seen s GROUP BY s.d
