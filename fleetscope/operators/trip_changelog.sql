-- The whole trip after every accepted start, waypoint and end.
WITH v0 AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
v AS (SELECT * FROM v0),
s AS (
    SELECT *,
           last_value(CASE WHEN event_type IN ('TRIP_START', 'TRIP_END') THEN event_type END IGNORE NULLS)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ctl
    FROM v
),
m AS (
    SELECT *, coalesce(prev_ctl = 'TRIP_START', false) AS in_trip,
           sum(CASE WHEN event_type = 'TRIP_START' AND coalesce(prev_ctl, '') <> 'TRIP_START' THEN 1 ELSE 0 END)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no,
           struct_pack(time := make_timestamp(t * 1000), location := location) AS point
    FROM s
),
acc AS (
    SELECT * FROM m
    WHERE (event_type = 'TRIP_START' AND NOT in_trip) OR (event_type = 'TRIP_END' AND in_trip)
       OR (event_type = 'LOCATED' AND in_trip)
)
SELECT seq, make_timestamp(t * 1000) AS record_time, vehicle_id, trip_no,
       first_value(point) OVER w AS start_point,
       CASE WHEN event_type = 'TRIP_END' THEN point END AS end_point,
       event_type <> 'TRIP_END' AS ongoing,
       list_filter(list(CASE WHEN event_type = 'LOCATED' THEN point END) OVER w,
                   lambda x: x IS NOT NULL) AS waypoints
FROM acc
WINDOW w AS (PARTITION BY vehicle_id, trip_no ORDER BY t, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
