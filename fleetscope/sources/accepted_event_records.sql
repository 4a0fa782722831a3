-- Event records whose payload is a valid event object, decoded into typed columns.
WITH r AS (
    SELECT topic_partition, record_offset, record_time, payload,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
    FROM event_messages
),
c AS (
    SELECT *,
           CASE
               WHEN payload IS NULL THEN 'null_payload'
               WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
               WHEN coalesce(json_type(j, '$.id'), '') <> 'VARCHAR' OR j->>'$.id' = '' THEN 'missing_id'
               WHEN coalesce(json_type(j, '$.eventTime'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_event_time'
               WHEN coalesce(json_type(j, '$.type'), '') <> 'VARCHAR'
                    OR j->>'$.type' NOT IN ('TRIP_START', 'TRIP_END', 'LOCATED') THEN 'bad_type'
               WHEN coalesce(json_type(j, '$.newState'), 'NULL') <> 'NULL'
                    AND (json_type(j, '$.newState') <> 'VARCHAR'
                         OR j->>'$.newState' NOT IN ('ON_TRIP', 'AVAILABLE', 'UNKNOWN')) THEN 'bad_state'
           END AS reason
    FROM r
)
SELECT topic_partition, record_offset, j->>'$.id' AS vehicle_id,
       make_timestamp((j->>'$.eventTime')::BIGINT * 1000) AS event_time,
       j->>'$.provider' AS provider,
       CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN struct_pack(
           latitude := CASE WHEN json_type(j, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            THEN (j->>'$.location.latitude')::DOUBLE END,
           longitude := CASE WHEN json_type(j, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             THEN (j->>'$.location.longitude')::DOUBLE END) END AS location,
       j->>'$.type' AS event_type, j->>'$.newState' AS new_state
FROM c WHERE reason IS NULL
