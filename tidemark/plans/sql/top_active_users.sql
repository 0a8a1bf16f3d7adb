SELECT CAST(row_number() OVER (ORDER BY events DESC, id) AS INTEGER) AS rank, id, events
FROM (SELECT id, count(*) AS events FROM actions WHERE id IS NOT NULL GROUP BY id)
QUALIFY rank <= 100
