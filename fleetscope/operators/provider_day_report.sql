-- Per provider and UTC day: events, rentals, returns, trips opened and sequence errors.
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
)
SELECT provider, day, events, rentals, returns, rentals - duplicate_starts AS trips_opened,
       duplicate_starts, orphan_ends
FROM (
    SELECT provider, CAST(make_timestamp(t * 1000) AS DATE) AS day, count(*) AS events,
           count(*) FILTER (WHERE event_type = 'TRIP_START') AS rentals,
           count(*) FILTER (WHERE event_type = 'TRIP_END') AS returns,
           count(*) FILTER (WHERE event_type = 'TRIP_START' AND in_trip) AS duplicate_starts,
           count(*) FILTER (WHERE event_type = 'TRIP_END' AND NOT in_trip) AS orphan_ends
    FROM m WHERE provider IS NOT NULL
    GROUP BY provider, day)
