SELECT "partition", "offset", id,
       row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS n
FROM actions WHERE id IS NOT NULL
