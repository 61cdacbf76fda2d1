WITH w AS (
  SELECT * FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')),
e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
cp AS (SELECT DISTINCT chain_id, polygon_id FROM place WHERE chain_id IS NOT NULL),
seen AS (SELECT DISTINCT cp.chain_id, w.advertiser_id FROM w JOIN cp ON w.polygon_id = cp.polygon_id
         WHERE w.advertiser_id IN (SELECT id FROM e)),
conv AS (SELECT chain_id, count(*) AS converted FROM seen GROUP BY chain_id),
pl AS (SELECT chain_id, count(*) AS places FROM place WHERE chain_id IS NOT NULL GROUP BY chain_id)
SELECT pl.chain_id, pl.places, coalesce(conv.converted, 0) AS converted
FROM pl LEFT JOIN conv ON pl.chain_id = conv.chain_id
