SELECT id, count(*) AS "count" FROM actions GROUP BY id
