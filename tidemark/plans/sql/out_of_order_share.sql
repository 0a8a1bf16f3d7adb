, ordered AS (
  SELECT topic, "partition", "timestamp",
         lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records))
SELECT topic, "partition", count(*) - 1 AS pairs,
       count(*) FILTER (WHERE "timestamp" < prev_ts) AS backward,
       count(*) FILTER (WHERE "timestamp" < prev_ts) / (count(*) - 1) AS share
FROM ordered GROUP BY topic, "partition" HAVING count(*) >= 2
