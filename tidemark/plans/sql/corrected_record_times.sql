, lags AS (
  SELECT "partition", "offset", "timestamp",
         list_sort(list(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                   ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)) AS around
  FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM actions)),
senders AS (
  SELECT topic, "partition", "offset", min(producer_id) AS producer_id
  FROM receipts WHERE acked_at IS NOT NULL AND topic = 'member-actions' GROUP BY ALL),
sent AS (
  SELECT l.*, producer_id, epoch_us("timestamp") - around[(len(around) + 1) // 2] AS lag
  FROM lags l LEFT JOIN senders s USING ("partition", "offset")),
errors AS (
  SELECT producer_id, (list(lag ORDER BY lag))[(count(*) + 1) // 2] AS error
  FROM sent WHERE lag IS NOT NULL AND producer_id IS NOT NULL GROUP BY producer_id)
SELECT "partition", "offset", producer_id, "timestamp",
       make_timestamp(epoch_us("timestamp") - coalesce(error, 0)) AS corrected_timestamp
FROM sent LEFT JOIN errors USING (producer_id)
