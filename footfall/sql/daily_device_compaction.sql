WITH r AS (SELECT DISTINCT * FROM daily_device),
c AS (SELECT advertiser_id, app_id, year, month, day, list_sort(list_distinct(list(x))) AS countries
      FROM (SELECT advertiser_id, app_id, year, month, day, unnest(countries) AS x FROM r)
      WHERE x IS NOT NULL GROUP BY ALL)
SELECT r.advertiser_id, r.app_id, min(r.os) AS os, sum(r.event_count) AS event_count,
       coalesce(any_value(c.countries), []) AS countries, r.year, r.month, r.day
FROM r LEFT JOIN c ON r.advertiser_id IS NOT DISTINCT FROM c.advertiser_id AND r.app_id IS NOT DISTINCT FROM c.app_id
  AND r.year = c.year AND r.month = c.month AND r.day = c.day
GROUP BY r.advertiser_id, r.app_id, r.year, r.month, r.day
