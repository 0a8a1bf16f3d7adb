SELECT CAST("timestamp" AS DATE) AS day, count(*) AS events, count(DISTINCT id) AS users
FROM actions GROUP BY day
