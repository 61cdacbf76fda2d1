WITH e AS (SELECT DISTINCT id FROM exposure_log WHERE contains(guid, '{tag}'))
SELECT id FROM e UNION SELECT other_maid FROM household_edge WHERE maid IN (SELECT id FROM e)
