, days AS (SELECT DISTINCT id, CAST("timestamp" AS DATE) AS day FROM actions WHERE id IS NOT NULL),
firsts AS (SELECT id, min(day) AS first_day FROM days GROUP BY id)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) FILTER (WHERE day > first_day) AS returning_users
FROM days JOIN firsts USING (id) GROUP BY day
