, named AS (SELECT DISTINCT "partition", "offset" FROM receipts
            WHERE acked_at IS NOT NULL AND topic = 'member-actions'),
marked AS (
  SELECT a."partition", a."offset", a."timestamp", a.value, n."offset" IS NOT NULL AS acked
  FROM actions a LEFT JOIN named n USING ("partition", "offset")),
twinned AS (
  SELECT *, value IS NOT NULL AND bool_or(acked) OVER (PARTITION BY value, "timestamp") AS twin
  FROM marked)
SELECT "partition", "offset", "timestamp", coalesce(twin, false) AS has_twin
FROM twinned WHERE NOT acked
