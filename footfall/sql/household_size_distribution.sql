WITH m AS (
  SELECT DISTINCT hh_id, dev FROM (
    SELECT hh_id, maid AS dev FROM household_edge WHERE hh_id IS NOT NULL
    UNION ALL SELECT hh_id, other_maid FROM household_edge WHERE hh_id IS NOT NULL) x
  WHERE dev IS NOT NULL),
s AS (SELECT hh_id, count(*) AS devices FROM m GROUP BY hh_id)
SELECT devices, count(*) AS households FROM s GROUP BY devices
