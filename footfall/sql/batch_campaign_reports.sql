WITH req AS (
  SELECT request_id, guid_tag AS tag, project_id, date_from, date_to,
         coalesce(include_households, false) AS hh
  FROM report_request
  WHERE guid_tag IS NOT NULL AND project_id IN (SELECT id FROM project)),
tags AS (SELECT DISTINCT tag FROM req),
e AS (SELECT DISTINCT t.tag, x.id FROM tags t JOIN exposure_log x ON contains(x.guid, t.tag)),
m AS (SELECT tag, id FROM e WHERE id IN (SELECT advertiser_id FROM daily_device WHERE year = {panel_year})),
pr AS (
  SELECT id AS project_id, coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project),
z AS (
  SELECT DISTINCT pr.project_id, p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
c AS (
  SELECT DISTINCT r.request_id, ev.advertiser_id AS id
  FROM req r
  JOIN z ON z.project_id = r.project_id
  JOIN polygon_event ev ON ev.polygon_id = z.polygon_id
   AND ev.d BETWEEN strftime(r.date_from, '%Y%m%d') AND strftime(r.date_to, '%Y%m%d')
  JOIN e ON e.tag = r.tag AND e.id = ev.advertiser_id),
hm AS (SELECT tag, id FROM m UNION SELECT m.tag, h.other_maid FROM m JOIN household_edge h ON h.maid = m.id),
hc AS (SELECT request_id, id FROM c UNION SELECT c.request_id, h.other_maid FROM c JOIN household_edge h ON h.maid = c.id),
ce AS (SELECT tag, count(*) AS n FROM e GROUP BY tag),
cm AS (SELECT tag, count(*) AS n FROM m GROUP BY tag),
chm AS (SELECT tag, count(*) AS n FROM hm GROUP BY tag),
cc AS (SELECT request_id, count(*) AS n FROM c GROUP BY request_id),
chc AS (SELECT request_id, count(*) AS n FROM hc GROUP BY request_id)
SELECT r.request_id, 1 AS position, 'exposed' AS metric, coalesce(ce.n, 0) AS devices
FROM req r LEFT JOIN ce ON ce.tag = r.tag
UNION ALL
SELECT r.request_id, 2, 'matched', coalesce(cm.n, 0) FROM req r LEFT JOIN cm ON cm.tag = r.tag
UNION ALL
SELECT r.request_id, 3, 'matched_household', coalesce(chm.n, 0) FROM req r LEFT JOIN chm ON chm.tag = r.tag WHERE r.hh
UNION ALL
SELECT r.request_id, 4, 'converted', coalesce(cc.n, 0) FROM req r LEFT JOIN cc ON cc.request_id = r.request_id
UNION ALL
SELECT r.request_id, 5, 'converted_household', coalesce(chc.n, 0) FROM req r LEFT JOIN chc ON chc.request_id = r.request_id WHERE r.hh
