SELECT r.topic, r."partition", r."offset", r."timestamp",
       (epoch_us(r."timestamp") - epoch_us(s.captured_at)) / 1e6 AS ahead_seconds
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records) r
JOIN snapshot s USING (topic, "partition")
WHERE r."timestamp" > s.captured_at
