, newest AS (
  SELECT topic, "partition", max("offset") AS last_offset,
         arg_max("timestamp", "offset") AS last_timestamp
  FROM records GROUP BY topic, "partition")
SELECT s.topic, s."partition", n.last_offset, s.log_end_offset,
       CASE WHEN n.last_offset IS NULL THEN s.log_end_offset - s.log_start_offset
            ELSE greatest(s.log_end_offset - n.last_offset - 1, 0) END AS lag_messages,
       n.last_timestamp, s.captured_at,
       (epoch_us(s.captured_at) - epoch_us(n.last_timestamp)) / 1e6 AS staleness_seconds
FROM snapshot s LEFT JOIN newest n USING (topic, "partition")
