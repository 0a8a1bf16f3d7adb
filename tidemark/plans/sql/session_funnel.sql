, journey_docs AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS doc
  FROM journey_records WHERE topic = 'member-journeys'),
steps AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((doc -> '$.id')::VARCHAR AS BIGINT) END AS id,
         nullif(regexp_extract(doc ->> '$.action', '^([A-Z]+)-', 1), '') AS family
  FROM journey_docs),
gaps AS (
  SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER in_time) AS gap
  FROM steps WHERE id IS NOT NULL WINDOW in_time AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")),
sessions AS (
  SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset"
                                                     ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps),
named AS (
  SELECT *, lag(family) OVER (PARTITION BY id, session ORDER BY "timestamp", "partition", "offset") AS before
  FROM sessions WHERE family IS NOT NULL)
SELECT s.id, s.session_start, coalesce(f.families, []::VARCHAR[]) AS families
FROM (SELECT id, session, min("timestamp") AS session_start FROM sessions GROUP BY ALL) s
LEFT JOIN (SELECT id, session, list(family ORDER BY "timestamp", "partition", "offset") AS families
           FROM named WHERE before IS DISTINCT FROM family GROUP BY ALL) f USING (id, session)
