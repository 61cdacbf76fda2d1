WITH once AS (
  SELECT DISTINCT advertiser_id, created_on, event_id, geohash FROM polygon_event
  WHERE advertiser_id IS NOT NULL AND created_on IS NOT NULL AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]+')),
bits AS (
  SELECT *, [(instr('0123456789bcdefghjkmnpqrstuvwxyz', geohash[k // 5 + 1]) - 1) >> (4 - k % 5) & 1 FOR k IN range(5 * length(geohash))] AS b
  FROM once),
placed AS (
  SELECT advertiser_id, created_on, event_id,
         radians(-180 + 360 * (list_sum([b[k + 1] / 2 ** (k // 2 + 1) FOR k IN range(0, len(b), 2)]) + 0.5 / 2 ** ((len(b) + 1) // 2))) AS lon,
         radians(-90 + 180 * (list_sum([b[k + 1] / 2 ** (k // 2 + 1) FOR k IN range(1, len(b), 2)]) + 0.5 / 2 ** (len(b) // 2))) AS lat
  FROM bits),
steps AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, epoch_us(created_on) - epoch_us(lag(created_on) OVER w) AS micros
  FROM placed WINDOW w AS (PARTITION BY advertiser_id ORDER BY created_on, event_id)),
far AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) AS km FROM steps),
jumps AS (SELECT *, coalesce(km > 50 AND (micros = 0 OR km / (micros / 3.6e9) > 1000), false) AS jump FROM far)
SELECT advertiser_id, count(*) AS sightings, count(*) FILTER (WHERE jump) AS jumps,
       min(created_on) FILTER (WHERE jump) AS first_jump, max(created_on) FILTER (WHERE jump) AS last_jump
FROM jumps GROUP BY advertiser_id HAVING count(*) FILTER (WHERE jump) > 0
