SELECT CAST("timestamp" AS VARCHAR) AS "timestamp", body AS value FROM actions
