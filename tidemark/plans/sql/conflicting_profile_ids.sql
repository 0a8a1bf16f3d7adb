SELECT id, count(*) AS variants, sum(n) AS "rows"
FROM (SELECT id, user_name, user_age, count(*) AS n FROM user_profiles GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
