-- The state each event implies: after the latest start or end up to and including it.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
s AS (
    SELECT *,
           last_value(CASE WHEN event_type IN ('TRIP_START', 'TRIP_END') THEN event_type END IGNORE NULLS)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ctl
    FROM v
),
m AS (
    SELECT *,
           coalesce(prev_ctl = 'TRIP_START', false) AS in_trip,
           CASE WHEN event_type IN ('TRIP_START', 'TRIP_END') THEN event_type ELSE prev_ctl END AS ctl,
           sum(CASE WHEN event_type = 'TRIP_START' AND coalesce(prev_ctl, '') <> 'TRIP_START' THEN 1 ELSE 0 END)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
    FROM s
)
SELECT seq, vehicle_id, make_timestamp(t * 1000) AS event_time, event_type,
       CASE ctl WHEN 'TRIP_START' THEN 'ON_TRIP' WHEN 'TRIP_END' THEN 'AVAILABLE' ELSE 'UNKNOWN' END AS state
FROM m
