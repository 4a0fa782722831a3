-- Per vehicle: events, trips opened and finished, waypoints, errors and parked time.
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
    SELECT *, coalesce(prev_ctl = 'TRIP_START', false) AS in_trip FROM s
),
c AS (
    SELECT vehicle_id, event_type, t, lead(t) OVER w AS e, lead(event_type) OVER w AS next_type
    FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END')
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY t, seq)
),
parked AS (
    SELECT vehicle_id,
           sum(CASE WHEN next_type = 'TRIP_START' THEN e - t
                    WHEN next_type IS NULL THEN (SELECT max(t) FROM v) - t
                    ELSE 0 END)::BIGINT AS parked_ms
    FROM c WHERE event_type = 'TRIP_END' GROUP BY vehicle_id
),
act AS (
    SELECT vehicle_id, count(*) AS events,
           count(*) FILTER (WHERE event_type = 'TRIP_START' AND NOT in_trip) AS trips_opened,
           count(*) FILTER (WHERE event_type = 'TRIP_END' AND in_trip) AS trips_finished,
           count(*) FILTER (WHERE event_type = 'LOCATED' AND in_trip) AS waypoints,
           count(*) FILTER (WHERE (event_type = 'TRIP_START' AND in_trip)
                               OR (event_type = 'TRIP_END' AND NOT in_trip)) AS errors
    FROM m GROUP BY vehicle_id
)
SELECT act.*, coalesce(parked.parked_ms, 0) AS parked_ms
FROM act LEFT JOIN parked USING (vehicle_id)
