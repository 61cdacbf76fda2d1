WITH pr AS (
  SELECT coalesce(list_filter(place_ids, lambda x: x IS NOT NULL), []) AS pl, chain_id,
         coalesce(list_filter(country_id, lambda x: x IS NOT NULL), []) AS co
  FROM project WHERE id = {project_id}),
z AS (
  SELECT p.polygon_id FROM place p, pr
  WHERE (len(pr.pl) = 0 OR list_contains(pr.pl, p.id))
    AND (pr.chain_id IS NULL OR p.chain_id = pr.chain_id)
    AND (len(pr.co) = 0 OR list_contains(pr.co, p.country))),
visitors AS (
  SELECT DISTINCT advertiser_id FROM polygon_event
  WHERE d BETWEEN strftime(DATE '{start}', '%Y%m%d') AND strftime(DATE '{end}', '%Y%m%d')
    AND polygon_id IN (SELECT polygon_id FROM z) AND advertiser_id IS NOT NULL),
exposed AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL),
devices AS (
  SELECT CAST(pow(2, floor(log2(count(DISTINCT (month, day))))) AS BIGINT) AS band,
         advertiser_id IN (SELECT id FROM exposed) AS e, advertiser_id IN (SELECT advertiser_id FROM visitors) AS v
  FROM daily_device WHERE year = {panel_year} AND advertiser_id IS NOT NULL GROUP BY advertiser_id),
bands AS (
  SELECT band, count(*) FILTER (WHERE e) AS exposed, count(*) FILTER (WHERE e AND v) AS exposed_visited,
         count(*) FILTER (WHERE NOT e) AS control, count(*) FILTER (WHERE NOT e AND v) AS control_visited,
         CAST(exposed AS DOUBLE) * control_visited / nullif(control, 0) AS expected
  FROM devices GROUP BY band),
both_rows AS (
  SELECT * FROM bands
  UNION ALL
  SELECT 0, coalesce(sum(exposed), 0), coalesce(sum(exposed_visited), 0), coalesce(sum(control), 0),
         coalesce(sum(control_visited), 0), coalesce(sum(expected), 0)
  FROM bands WHERE exposed > 0 AND control > 0)
SELECT *, exposed_visited / nullif(expected, 0) AS ratio FROM both_rows
