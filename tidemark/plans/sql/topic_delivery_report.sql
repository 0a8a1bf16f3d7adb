SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM (SELECT DISTINCT topic, "partition", "offset" FROM records) GROUP BY topic, "partition"
