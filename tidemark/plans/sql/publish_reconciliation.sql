, per_message AS (
  SELECT producer_id, seq, count(*) AS attempts,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         bool_or(acked_at IS NOT NULL) AS delivered
  FROM receipts GROUP BY producer_id, seq),
missing AS (
  SELECT producer_id, count(*) AS acked_missing FROM receipts s
  WHERE acked_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_records r
    WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" = s."offset")
  GROUP BY producer_id)
SELECT producer_id, count(*) AS messages, sum(attempts) AS attempts,
       sum(failed) AS failed_attempts, count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE NOT delivered) AS unconfirmed,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       coalesce(max(m.acked_missing), 0) AS acked_missing
FROM per_message LEFT JOIN missing m USING (producer_id) GROUP BY producer_id
