SELECT CAST("timestamp" AS VARCHAR) AS "timestamp", id, action FROM actions
