-- Published parking records with an f1 object, as flat typed rows.
WITH r AS (
    SELECT topic_partition, record_offset, record_time, payload::JSON AS j
    FROM parking_messages
    WHERE payload IS NOT NULL AND json_valid(payload)
)
SELECT topic_partition, record_offset, make_timestamp(epoch_us(record_time)) AS record_time,
       j->>'$.f0' AS vehicle_id, j->>'$.f1.provider' AS provider,
       CASE WHEN json_type(j, '$.f1.location') = 'OBJECT' THEN struct_pack(
           latitude := CASE WHEN json_type(j, '$.f1.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            THEN (j->>'$.f1.location.latitude')::DOUBLE END,
           longitude := CASE WHEN json_type(j, '$.f1.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                             THEN (j->>'$.f1.location.longitude')::DOUBLE END) END AS location,
       CASE WHEN json_type(j, '$.f1.start') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp((j->>'$.f1.start')::BIGINT * 1000) END AS start_time,
       CASE WHEN json_type(j, '$.f1.end') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp((j->>'$.f1.end')::BIGINT * 1000) END AS end_time,
       CASE WHEN json_type(j, '$.f1.resolution') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN ((j->>'$.f1.resolution')::DECIMAL(20, 9) * 1000)::BIGINT END AS resolution_ms,
       CASE WHEN json_type(j, '$.f1.scheduledEnd') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp((j->>'$.f1.scheduledEnd')::BIGINT * 1000) END AS scheduled_end,
       CASE WHEN json_type(j, '$.f1.parkingDurationMillis') IN ('BIGINT', 'UBIGINT')
            THEN (j->>'$.f1.parkingDurationMillis')::BIGINT END AS duration_ms,
       CASE WHEN json_type(j, '$.f1.availability') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j->>'$.f1.availability')::DOUBLE END AS availability
FROM r
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.f1') = 'OBJECT'
