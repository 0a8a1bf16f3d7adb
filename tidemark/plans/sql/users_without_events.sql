SELECT id, count(*) AS profile_rows FROM user_profiles p
WHERE NOT EXISTS (SELECT 1 FROM actions a WHERE a.id = p.id)
GROUP BY id
