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
os AS (
  SELECT r.request_id, x.advertiser_id AS id, x.os FROM req r, (SELECT DISTINCT advertiser_id, os FROM daily_device WHERE year = {panel_year} AND os IN (0, 1)) x
  UNION
  SELECT r.request_id, ev.advertiser_id, ev.os FROM req r
  JOIN (SELECT DISTINCT advertiser_id, os, d FROM polygon_event WHERE os IN (0, 1)) ev
    ON ev.d BETWEEN strftime(r.date_from, '%Y%m%d') AND strftime(r.date_to, '%Y%m%d')),
device AS (
  SELECT r.request_id, e.id, coalesce(CASE os.os WHEN 0 THEN 'ios' WHEN 1 THEN 'android' END, 'unknown') AS os,
         m.id IS NOT NULL AS matched, c.id IS NOT NULL AS converted
  FROM req r JOIN e ON e.tag = r.tag
  LEFT JOIN os ON os.request_id = r.request_id AND os.id = e.id
  LEFT JOIN m ON m.tag = r.tag AND m.id = e.id
  LEFT JOIN c ON c.request_id = r.request_id AND c.id = e.id),
metric(position, metric) AS (VALUES (1, 'exposed'), (2, 'matched'), (4, 'converted')),
label(os) AS (VALUES ('ios'), ('android'), ('unknown'))
SELECT r.request_id, k.position, k.metric, l.os,
       count(v.request_id) FILTER (WHERE k.position = 1 OR (k.position = 2 AND v.matched) OR (k.position = 4 AND v.converted)) AS devices
FROM req r CROSS JOIN metric k CROSS JOIN label l
LEFT JOIN device v ON v.request_id = r.request_id AND v.os = l.os
GROUP BY ALL
