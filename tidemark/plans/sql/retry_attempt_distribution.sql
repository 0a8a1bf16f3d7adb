SELECT attempt, count(*) AS attempts, count(acked_at) AS successes, count(error) AS failures,
       count(acked_at) / count(*) AS success_share
FROM receipts GROUP BY attempt
