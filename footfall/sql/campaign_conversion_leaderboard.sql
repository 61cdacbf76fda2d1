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
vis AS (SELECT DISTINCT advertiser_id AS id FROM w WHERE advertiser_id IS NOT NULL AND polygon_id IN (SELECT polygon_id FROM z)),
coded AS (SELECT DISTINCT regexp_extract(guid, '^px-([^-]+)-', 1) AS campaign, id FROM exposure_log
          WHERE regexp_extract(guid, '^px-([^-]+)-', 1) <> '')
SELECT campaign, count(*) AS exposed,
       count(*) FILTER (WHERE id IN (SELECT id FROM vis)) AS converted,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM vis)) AS DOUBLE) / count(*) AS rate
FROM coded GROUP BY campaign
