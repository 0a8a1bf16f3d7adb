SELECT date_trunc('hour', sent_at) AS hour,
       regexp_replace(split_part(error, ':', 1), '^\s+|\s+$', '', 'g') AS kind,
       count(*) AS failures, count(DISTINCT producer_id) AS producers
FROM receipts WHERE error IS NOT NULL GROUP BY ALL
