-- Shared definitions for the reference queries (DuckDB). Tables are views
-- named topic_records, user_profiles, send_receipts and partition_offsets.
-- Timestamps are naive UTC; copies of a record are identical, so DISTINCT
-- over all columns keeps each record once. Bodies follow the payload rules:
-- a JSON object's last "id" member if it is a 64-bit integer, and its last
-- "action" member (strings as text, other values as compact JSON).
WITH records AS (
  SELECT DISTINCT key, value, topic, "partition", "offset",
         timezone('UTC', "timestamp") AS "timestamp", timestampType
  FROM topic_records
), action_docs AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS body,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS doc
  FROM records WHERE topic = 'member-actions'
), action_members AS (
  SELECT *,
         list_last(list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')),
                               lambda m: m[1] = 'id')) AS id_member,
         list_last(list_filter(list_zip(json_keys(doc), json_extract(doc, '$.*')),
                               lambda m: m[1] = 'action')) AS action_member
  FROM action_docs
), actions AS (
  SELECT "partition", "offset", "timestamp", value, body, doc,
         CASE WHEN json_type(id_member[2]) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(id_member[2]::VARCHAR AS BIGINT) END AS id,
         CASE WHEN action_member IS NULL OR json_type(action_member[2]) = 'NULL' THEN NULL
              WHEN json_type(action_member[2]) = 'VARCHAR' THEN action_member[2] ->> '$'
              ELSE action_member[2]::VARCHAR END AS action,
         json_type(action_member[2]) AS action_type
  FROM action_members
), receipts AS (
  SELECT DISTINCT receipt_id, producer_id, seq, attempt,
         timezone('UTC', sent_at) AS sent_at, timezone('UTC', acked_at) AS acked_at,
         topic, "partition", "offset", error
  FROM send_receipts
), snapshot AS (
  SELECT topic, "partition", log_start_offset, log_end_offset,
         timezone('UTC', captured_at) AS captured_at
  FROM partition_offsets
)
