, gaps AS (
  SELECT id, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
           PARTITION BY id ORDER BY "timestamp", "partition", "offset"))) / 1e6 AS gap
  FROM actions WHERE id IS NOT NULL)
SELECT id, count(gap) AS gaps, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM gaps GROUP BY id HAVING count(gap) >= 1
