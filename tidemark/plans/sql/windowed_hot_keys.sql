, per_id AS (SELECT date_trunc('hour', "timestamp") AS window_start, id, count(*) AS events
             FROM actions GROUP BY ALL),
totals AS (SELECT window_start, sum(events) AS total FROM per_id GROUP BY window_start)
SELECT window_start, id, events, events / total AS share
FROM per_id JOIN totals USING (window_start)
WHERE total >= 20 AND events * 10 > total
