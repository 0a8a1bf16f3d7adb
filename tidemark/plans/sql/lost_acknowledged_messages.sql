SELECT s.producer_id, s.seq, s."partition", s."offset",
       CASE WHEN o.topic IS NULL THEN 'unknown_partition'
            WHEN s."offset" < o.log_start_offset THEN 'below_log_start'
            WHEN s."offset" >= o.log_end_offset THEN 'beyond_log_end'
            ELSE 'missing_in_range' END AS reason
FROM receipts s LEFT JOIN snapshot o USING (topic, "partition")
WHERE s.acked_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM topic_records r
  WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" = s."offset")
