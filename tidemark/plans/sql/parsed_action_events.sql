SELECT "partition", "offset", "timestamp", id, action FROM actions
