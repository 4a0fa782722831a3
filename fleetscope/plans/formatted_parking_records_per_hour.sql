-- Hourly availability from published parking records, with formatted bounds.
WITH r AS (
    SELECT record_time,
           payload->>'$.f1.provider' AS provider,
           CASE WHEN json_type(payload, '$.f1.parkingDurationMillis') IN ('BIGINT', 'UBIGINT')
                THEN (payload->>'$.f1.parkingDurationMillis')::BIGINT ELSE 0 END AS ms
    FROM parking_messages
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.f1') = 'OBJECT'
)
SELECT provider, sum(ms)::DOUBLE / 3600000 AS availability,
       strftime(make_timestamp(h * 3600000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((h + 1) * 3600000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT provider, epoch_us(record_time) // 3600000000 AS h, ms FROM r WHERE provider IS NOT NULL)
GROUP BY provider, h
