, pairs AS (SELECT DISTINCT id, action FROM actions WHERE id IS NOT NULL AND action IS NOT NULL),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM pairs a JOIN pairs b USING (action)),
labels AS (
  SELECT src AS id, min(dst) AS group_id FROM (
    WITH RECURSIVE reach(src, dst) AS (
      SELECT src, dst FROM links
      UNION
      SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
    SELECT * FROM reach)
  GROUP BY src),
sizes AS (SELECT group_id, count(*) AS group_size FROM labels GROUP BY group_id)
SELECT id, group_id, group_size FROM labels JOIN sizes USING (group_id) WHERE group_size >= 2
