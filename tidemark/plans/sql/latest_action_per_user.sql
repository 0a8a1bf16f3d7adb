SELECT id, arg_max(action, ("timestamp", "partition", "offset")) AS action,
       max("timestamp") AS "timestamp",
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset"
FROM actions WHERE id IS NOT NULL AND action IS NOT NULL GROUP BY id
