-- Finished trips between 0.01-degree cells: each closing end with the first start since the end before it.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IN ('TRIP_START', 'TRIP_END')
),
rounds AS (
    SELECT *, coalesce(sum((event_type = 'TRIP_END')::INT) OVER (
        PARTITION BY vehicle_id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS round
    FROM v
),
trips AS (
    SELECT vehicle_id, round,
           arg_min({'t': t, 'p': location}, (t, seq)) FILTER (WHERE event_type = 'TRIP_START') AS a,
           arg_min({'t': t, 'p': location}, (t, seq)) FILTER (WHERE event_type = 'TRIP_END') AS b
    FROM rounds GROUP BY vehicle_id, round
)
SELECT floor(a.p.latitude * 100)::BIGINT AS from_lat, floor(a.p.longitude * 100)::BIGINT AS from_lon,
       floor(b.p.latitude * 100)::BIGINT AS to_lat, floor(b.p.longitude * 100)::BIGINT AS to_lon,
       count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(b.t - a.t) AS mean_duration_ms
FROM trips
WHERE a.p.latitude IS NOT NULL AND a.p.longitude IS NOT NULL AND b.p.latitude IS NOT NULL AND b.p.longitude IS NOT NULL
GROUP BY ALL
