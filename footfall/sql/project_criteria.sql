SELECT id AS project_id,
       list_sort(list_distinct(list_filter(coalesce(place_ids, []), lambda x: x IS NOT NULL))) AS place_ids,
       CASE WHEN chain_id IS NULL THEN CAST([] AS BIGINT[]) ELSE [chain_id] END AS chain_ids,
       list_sort(list_distinct(list_filter(coalesce(country_id, []), lambda x: x IS NOT NULL))) AS country_ids
FROM project
