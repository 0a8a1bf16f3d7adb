SELECT id, count(*) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM actions a
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.id = a.id)
GROUP BY id
