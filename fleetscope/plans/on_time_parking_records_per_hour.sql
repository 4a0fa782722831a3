-- Sum of published parking durations per provider and epoch hour of the record time,
-- without records that arrive more than 24 hours after the end of their hour.
WITH arrived AS (
    SELECT *, epoch_us(record_time) // 3600000000 AS h,
           max(epoch_us(record_time)) OVER (
               ORDER BY topic_partition NULLS FIRST, record_offset NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM parking_messages
), r AS (
    SELECT h,
           payload->>'$.f1.provider' AS provider,
           CASE WHEN json_type(payload, '$.f1.parkingDurationMillis') IN ('BIGINT', 'UBIGINT')
                THEN (payload->>'$.f1.parkingDurationMillis')::BIGINT ELSE 0 END AS ms
    FROM (SELECT h, CASE WHEN json_valid(payload) THEN payload END AS payload FROM arrived
          WHERE clock IS NULL OR clock - (h + 1) * 3600000000 <= 24 * 3600000000)
    WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.f1') = 'OBJECT'
)
SELECT provider,
       make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end,
       sum(ms)::BIGINT AS parked_ms,
       sum(ms)::DOUBLE / 3600000 AS availability
FROM r
WHERE provider IS NOT NULL AND h IS NOT NULL
GROUP BY provider, h
