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
seen AS (SELECT DISTINCT polygon_id, advertiser_id FROM w
         WHERE advertiser_id IS NOT NULL AND polygon_id IN (SELECT polygon_id FROM z)),
pp AS (SELECT polygon_id, count(*) FILTER (WHERE advertiser_id IN (SELECT id FROM e)) AS converted
       FROM seen GROUP BY polygon_id),
bp AS (SELECT z.place_id, coalesce(pp.converted, 0) AS converted
       FROM z LEFT JOIN pp ON z.polygon_id = pp.polygon_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY converted DESC, place_id ASC) AS INTEGER) AS rank, place_id, converted FROM bp)
SELECT r.rank, r.place_id, p.name, r.converted
FROM r JOIN place p ON p.id = r.place_id
WHERE r.rank <= 10
