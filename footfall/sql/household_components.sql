WITH RECURSIVE
v AS (
  SELECT DISTINCT id FROM (SELECT maid AS id FROM household_edge UNION ALL SELECT other_maid FROM household_edge) x
  WHERE id IS NOT NULL AND id <> '00000000-0000-0000-0000-000000000000'),
e AS (
  SELECT DISTINCT src, dst FROM (
    SELECT maid AS src, other_maid AS dst FROM household_edge
    UNION ALL SELECT other_maid, maid FROM household_edge) x
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    AND src <> '00000000-0000-0000-0000-000000000000' AND dst <> '00000000-0000-0000-0000-000000000000'),
reach(id, other) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.id, e.dst FROM reach r JOIN e ON r.other = e.src)
SELECT id, min(other) AS component, count(DISTINCT other) AS size FROM reach GROUP BY id
