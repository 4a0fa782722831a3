-- Trip sequence errors among the events a 30-second watermark has released.
WITH v0 AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
hz AS (SELECT max(t) - 30000 AS h FROM v0),
v AS (SELECT * FROM v0 WHERE t <= (SELECT h FROM hz)),
s AS (
    SELECT *,
           last_value(CASE WHEN event_type IN ('TRIP_START', 'TRIP_END') THEN event_type END IGNORE NULLS)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ctl
    FROM v
),
m AS (SELECT *, coalesce(prev_ctl = 'TRIP_START', false) AS in_trip FROM s)
SELECT seq, vehicle_id, make_timestamp(t * 1000) AS event_time,
       CASE WHEN event_type = 'TRIP_START' THEN 'DUPLICATE_START' ELSE 'ORPHAN_END' END AS error_code,
       CASE WHEN event_type = 'TRIP_START' THEN 'Trip start detected though a trip is still ongoing'
            ELSE 'Trip end detected though NO trip is ongoing' END AS message
FROM m
WHERE (event_type = 'TRIP_START' AND in_trip) OR (event_type = 'TRIP_END' AND NOT in_trip)
