SELECT action, count(*) AS records, count(DISTINCT id) AS ids,
       min("timestamp") = max("timestamp") AS same_timestamp
FROM actions WHERE action IS NOT NULL GROUP BY action HAVING count(*) >= 2
