, ordered AS (
  SELECT id, "timestamp",
         lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS prev_ts,
         "partition", "offset"
  FROM actions WHERE id IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 1800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered)
SELECT id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events
FROM numbered GROUP BY id, session
