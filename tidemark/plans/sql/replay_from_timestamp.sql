, recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records),
starts AS (SELECT topic, "partition", min("offset") AS start_offset FROM recs
           WHERE "timestamp" >= TIMESTAMP '2026-05-07 00:00:00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."timestamp"
FROM recs r JOIN starts s USING (topic, "partition") WHERE r."offset" >= s.start_offset
