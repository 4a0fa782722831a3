-- Sum of published parking durations per provider and epoch hour of the record time.
WITH r AS (
    SELECT record_time,
           payload->>'$.f1.provider' AS provider,
           CASE WHEN json_type(payload, '$.f1.parkingDurationMillis') IN ('BIGINT', 'UBIGINT')
                THEN (payload->>'$.f1.parkingDurationMillis')::BIGINT ELSE 0 END AS ms
    FROM parking_messages
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.f1') = 'OBJECT'
)
SELECT provider,
       make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end,
       sum(ms)::BIGINT AS parked_ms,
       sum(ms)::DOUBLE / 3600000 AS availability
FROM (SELECT provider, epoch_us(record_time) // 3600000000 AS h, ms FROM r WHERE provider IS NOT NULL)
GROUP BY provider, h
