SELECT decode(value) AS body, "timestamp", count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM actions WHERE value IS NOT NULL
GROUP BY value, "timestamp" HAVING count(*) >= 2
