WITH r AS (SELECT DISTINCT * FROM daily_device WHERE year = {panel_year} AND advertiser_id IS NOT NULL),
c AS (SELECT advertiser_id, list_sort(list_distinct(list(x))) AS countries
      FROM (SELECT advertiser_id, unnest(countries) AS x FROM r) WHERE x IS NOT NULL GROUP BY advertiser_id)
SELECT r.advertiser_id,
       count(DISTINCT make_date(year, month, day)) AS active_days,
       count(DISTINCT app_id) AS apps,
       coalesce(sum(event_count), 0) AS events,
       coalesce(any_value(c.countries), []) AS countries,
       min(make_date(year, month, day)) AS first_day,
       max(make_date(year, month, day)) AS last_day
FROM r LEFT JOIN c ON r.advertiser_id = c.advertiser_id
GROUP BY r.advertiser_id
