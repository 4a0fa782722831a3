-- Delay from an event to its record, per provider and hour of the event.
WITH r AS (
    SELECT record_time, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
    FROM event_messages
),
accepted AS (
    SELECT j->>'$.provider' AS provider, (j->>'$.eventTime')::BIGINT AS t, epoch_us(record_time) // 1000 AS arrived
    FROM r
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AND j->>'$.id' <> ''
      AND json_type(j, '$.eventTime') IN ('BIGINT', 'UBIGINT')
      AND j->>'$.type' IN ('TRIP_START', 'TRIP_END', 'LOCATED')
      AND (coalesce(json_type(j, '$.newState'), 'NULL') = 'NULL'
           OR j->>'$.newState' IN ('ON_TRIP', 'AVAILABLE', 'UNKNOWN'))
)
SELECT provider, make_timestamp(t // 3600000 * 3600000000) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE arrived - t > 30000) AS late,
       quantile_disc(arrived - t, 0.5) AS median_ms, quantile_disc(arrived - t, 0.95) AS p95_ms,
       max(arrived - t) AS max_ms
FROM accepted GROUP BY provider, t // 3600000
