, judged AS (
  SELECT "partition", "offset", "timestamp", body,
         CASE WHEN value IS NULL THEN 'null_body'
              WHEN doc IS NULL THEN 'not_json'
              WHEN id IS NULL THEN 'bad_id'
              WHEN NOT coalesce(action_type = 'VARCHAR'
                                AND regexp_full_match(action, '[A-Z0-9]{20}'), false)
                THEN 'bad_action' END AS reason
  FROM actions)
SELECT * FROM judged WHERE reason IS NOT NULL
