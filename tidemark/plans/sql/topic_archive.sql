SELECT topic, "partition", "offset", "timestamp", timestampType AS timestamp_type,
       decode(key) AS key_text, decode(value) AS body, CAST("timestamp" AS DATE) AS day
FROM records
