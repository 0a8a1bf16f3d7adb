, tagged AS (
  SELECT r.topic, r."timestamp", a.id
  FROM records r LEFT JOIN actions a
    ON r.topic = 'member-actions' AND a."partition" = r."partition" AND a."offset" = r."offset"),
placed AS (
  SELECT topic, id, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start FROM tagged
  UNION ALL
  SELECT topic, id, time_bucket(INTERVAL 5 MINUTE, "timestamp") - INTERVAL 5 MINUTE FROM tagged)
SELECT topic, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS records, count(DISTINCT id) AS users
FROM placed GROUP BY topic, window_start
