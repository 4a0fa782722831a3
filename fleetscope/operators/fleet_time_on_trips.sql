-- Milliseconds on trips and parked, cut at every hour, per provider and hour.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
spans AS (
    SELECT provider, event_type, t AS s,
           coalesce(lead(t) OVER (PARTITION BY vehicle_id ORDER BY t, seq), (SELECT max(t) FROM v)) AS e
    FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END')
),
cut AS (SELECT *, unnest(range(s // 3600000, e // 3600000 + 1)) AS h FROM spans WHERE provider IS NOT NULL),
parts AS (SELECT *, least(e, (h + 1) * 3600000) - greatest(s, h * 3600000) AS ms FROM cut),
hours AS (
    SELECT provider, h, coalesce(sum(ms) FILTER (WHERE event_type = 'TRIP_START'), 0)::BIGINT AS on_trip_ms,
           coalesce(sum(ms) FILTER (WHERE event_type = 'TRIP_END'), 0)::BIGINT AS parked_ms
    FROM parts GROUP BY provider, h
)
SELECT provider, make_timestamp(h * 3600000000) AS window_start, on_trip_ms, parked_ms,
       on_trip_ms / (on_trip_ms + parked_ms) AS utilization
FROM hours WHERE on_trip_ms + parked_ms > 0
