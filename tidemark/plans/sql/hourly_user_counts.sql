SELECT id, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS events
FROM actions WHERE id IS NOT NULL GROUP BY ALL
