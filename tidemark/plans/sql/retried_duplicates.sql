, recs AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NOT NULL
              THEN count(*) OVER (PARTITION BY topic, value, "timestamp") END AS copies
  FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM records))
SELECT s.producer_id, s.seq, s."partition", s."offset", r.copies
FROM receipts s JOIN recs r USING (topic, "partition", "offset")
WHERE s.acked_at IS NOT NULL AND r.copies >= 2
