, numbers AS (
  SELECT producer_id, seq, lag(seq, 1, -1) OVER (PARTITION BY producer_id ORDER BY seq) AS before
  FROM (SELECT DISTINCT producer_id, seq FROM receipts))
SELECT producer_id, seq, seq AS last_seq, count(*) AS attempts,
       (list(error ORDER BY attempt DESC, receipt_id DESC))[1] AS last_error,
       CASE WHEN max(attempt) >= 6 THEN 'exhausted' ELSE 'unfinished' END AS state
FROM receipts GROUP BY producer_id, seq HAVING count(acked_at) = 0
UNION ALL
SELECT producer_id, before + 1, seq - 1, 0, NULL, 'unlogged' FROM numbers WHERE seq > before + 1
