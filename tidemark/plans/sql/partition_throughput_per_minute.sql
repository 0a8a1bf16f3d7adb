SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes, sum(coalesce(octet_length(key), 0)) AS key_bytes
FROM records GROUP BY ALL
