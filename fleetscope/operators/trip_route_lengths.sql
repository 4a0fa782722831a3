-- Great-circle length of each finished trip's route, without legs that are jumps.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IN ('TRIP_START', 'TRIP_END', 'LOCATED')
),
s AS (
    SELECT *, coalesce(last_value(CASE WHEN event_type <> 'LOCATED' THEN event_type END IGNORE NULLS)
               OVER (PARTITION BY vehicle_id ORDER BY t, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') = 'TRIP_START' AS in_trip
    FROM v
),
m AS (
    SELECT *, sum(CASE WHEN event_type = 'TRIP_START' AND NOT in_trip THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS trip_no
    FROM s
),
steps AS (SELECT * FROM m WHERE (event_type = 'TRIP_START') <> in_trip),
route AS (
    SELECT vehicle_id, trip_no, t, location.latitude AS lat, location.longitude AS lon,
           lag(t) OVER w AS t0, lag(location.latitude) OVER w AS lat0, lag(location.longitude) OVER w AS lon0
    FROM steps WHERE location.latitude IS NOT NULL AND location.longitude IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, trip_no ORDER BY t, seq)
),
legs AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ^ 2
                  + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2))) AS km
    FROM route WHERE t0 IS NOT NULL
),
judged AS (
    SELECT *, km > 200 * (t - t0) / 3600000 OR (t = t0 AND (lat <> lat0 OR lon <> lon0)) AS jump FROM legs
),
lengths AS (
    SELECT vehicle_id, trip_no, sum(km) FILTER (WHERE NOT jump) AS km, count(*) FILTER (WHERE jump) AS jumps
    FROM judged GROUP BY vehicle_id, trip_no
),
trips AS (
    SELECT vehicle_id, trip_no, max(t) FILTER (WHERE event_type = 'TRIP_END')
               - max(t) FILTER (WHERE event_type = 'TRIP_START') AS duration_ms
    FROM steps GROUP BY vehicle_id, trip_no
)
SELECT vehicle_id, trip_no, duration_ms, coalesce(km, 0) AS distance_km, coalesce(jumps, 0) AS jumps
FROM trips LEFT JOIN lengths USING (vehicle_id, trip_no) WHERE duration_ms IS NOT NULL
