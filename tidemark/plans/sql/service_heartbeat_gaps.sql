, beats AS (
  SELECT "partition", "offset", "timestamp", doc,
         CASE WHEN json_type(doc -> '$.service') = 'VARCHAR' THEN doc ->> '$.service' END AS service,
         CASE WHEN json_type(doc -> '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
         CASE WHEN json_type(doc -> '$.seq') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST((doc -> '$.seq')::VARCHAR AS BIGINT) END AS seq
  FROM (SELECT "partition", "offset", "timestamp",
               CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                         AND json_type(decode(value)::JSON) = 'OBJECT'
                    THEN decode(value)::JSON END AS doc
        FROM records WHERE topic = 'service-heartbeats')),
timed AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY service ORDER BY "timestamp", "partition", "offset") AS prev_ts
  FROM beats WHERE service IS NOT NULL),
per_service AS (
  SELECT service, count(*) AS heartbeats,
         count(*) FILTER (WHERE status = 'degraded') AS degraded,
         count(*) FILTER (WHERE status = 'down') AS down,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen,
         coalesce(max((epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6), 0.0) AS max_gap_seconds
  FROM timed GROUP BY service),
seqs AS (
  SELECT service, seq, lag(seq) OVER (PARTITION BY service ORDER BY seq) AS prev_seq
  FROM (SELECT DISTINCT service, seq FROM beats WHERE service IS NOT NULL AND seq IS NOT NULL)),
skips AS (SELECT service, count(*) FILTER (WHERE seq - prev_seq > 1) AS seq_gaps
          FROM seqs GROUP BY service)
SELECT p.*, coalesce(s.seq_gaps, 0) AS seq_gaps FROM per_service p LEFT JOIN skips s USING (service)
