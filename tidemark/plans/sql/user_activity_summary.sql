SELECT id, count(*) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT action) AS distinct_actions,
       EXISTS (SELECT 1 FROM user_profiles p WHERE p.id = a.id) AS has_profile
FROM actions a WHERE id IS NOT NULL GROUP BY id
