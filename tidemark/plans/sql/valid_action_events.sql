SELECT "partition", "offset", "timestamp", id, action FROM actions
WHERE id IS NOT NULL AND action_type = 'VARCHAR' AND regexp_full_match(action, '[A-Z0-9]{20}')
