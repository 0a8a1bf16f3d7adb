, ordered AS (
  SELECT topic, "partition", "offset", "timestamp",
         lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records))
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prev_ts) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM ordered WHERE epoch_us(prev_ts) - epoch_us("timestamp") > 600000000
