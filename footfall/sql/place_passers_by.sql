WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.id AS place_id, p.polygon_id, radians(p.lat) AS lat, radians(p.lon) AS lon FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
seen AS (
  SELECT DISTINCT advertiser_id AS id, polygon_id, geohash FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')
    AND advertiser_id IN (SELECT id FROM exposure_log WHERE contains(guid, '{tag}'))),
entered AS (SELECT DISTINCT place_id, id FROM z JOIN seen USING (polygon_id)),
bits AS (
  SELECT DISTINCT id, [(instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[k // 5 + 1]) - 1) >> (4 - k % 5) & 1 FOR k IN range(5 * length(geohash))] AS b
  FROM seen WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]+')),
placed AS (
  SELECT id,
         radians(-180 + 360 * (list_sum([b[k + 1] / 2 ** (k // 2 + 1) FOR k IN range(0, len(b), 2)]) + 0.5 / 2 ** ((len(b) + 1) // 2))) AS lon,
         radians(-90 + 180 * (list_sum([b[k + 1] / 2 ** (k // 2 + 1) FOR k IN range(1, len(b), 2)]) + 0.5 / 2 ** (len(b) // 2))) AS lat
  FROM bits),
near AS (
  SELECT DISTINCT place_id, id FROM z JOIN placed p
  ON 2 * 6371000 * asin(least(1, sqrt(sin((p.lat - z.lat) / 2) ** 2 + cos(p.lat) * cos(z.lat) * sin((p.lon - z.lon) / 2) ** 2))) <= 1000)
SELECT place_id, (SELECT count(*) FROM entered e WHERE e.place_id = z.place_id) AS entered,
       (SELECT count(*) FROM near n WHERE n.place_id = z.place_id
        AND NOT EXISTS (SELECT 1 FROM entered e WHERE e.place_id = n.place_id AND e.id = n.id)) AS passed_by
FROM z
