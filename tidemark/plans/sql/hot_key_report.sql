, per_id AS (SELECT id, count(*) AS events FROM actions GROUP BY id)
SELECT id, events, events / (SELECT sum(events) FROM per_id) AS share
FROM per_id WHERE events * 100 >= (SELECT sum(events) FROM per_id)
