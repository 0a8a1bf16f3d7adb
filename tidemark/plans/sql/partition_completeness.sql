, per_offset AS (SELECT topic, "partition", "offset", count(*) AS n
                 FROM topic_records GROUP BY ALL),
counted AS (
  SELECT s.topic, s."partition",
         count(p."offset") FILTER (WHERE p."offset" >= s.log_start_offset
                                     AND p."offset" < s.log_end_offset) AS present,
         count(p."offset") FILTER (WHERE p."offset" < s.log_start_offset) AS below_start,
         count(p."offset") FILTER (WHERE p."offset" >= s.log_end_offset) AS beyond_end,
         coalesce(sum(p.n) - count(p."offset"), 0) AS reread_rows
  FROM snapshot s LEFT JOIN per_offset p USING (topic, "partition")
  GROUP BY s.topic, s."partition")
SELECT c.topic, c."partition", s.log_end_offset - s.log_start_offset AS expected, present,
       s.log_end_offset - s.log_start_offset - present AS missing, below_start, beyond_end,
       reread_rows,
       CASE WHEN s.log_end_offset = s.log_start_offset THEN 1.0
            ELSE present / (s.log_end_offset - s.log_start_offset) END AS share_present
FROM counted c JOIN snapshot s USING (topic, "partition")
