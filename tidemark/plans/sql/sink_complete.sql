SELECT action, count(*) AS "count" FROM actions GROUP BY action
