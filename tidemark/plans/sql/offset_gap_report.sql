, present AS (
  SELECT DISTINCT r.topic, r."partition", r."offset"
  FROM records r JOIN snapshot s USING (topic, "partition")
  WHERE r."offset" >= s.log_start_offset AND r."offset" < s.log_end_offset),
marks AS (
  SELECT * FROM present
  UNION ALL SELECT topic, "partition", log_start_offset - 1 FROM snapshot
  UNION ALL SELECT topic, "partition", log_end_offset FROM snapshot),
stepped AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM marks)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM stepped WHERE "offset" - prev > 1
