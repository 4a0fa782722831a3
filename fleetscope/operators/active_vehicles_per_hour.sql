-- Vehicles with a valid event, and their events, per provider and epoch hour.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND provider IS NOT NULL
)
SELECT provider,
       make_timestamp(t // 3600000 * 3600000000) AS window_start,
       make_timestamp((t // 3600000 + 1) * 3600000000) AS window_end,
       count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS events
FROM v GROUP BY provider, t // 3600000
