-- Rentals (every TRIP_START) per provider and 5-minute epoch-aligned window.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT provider,
       make_timestamp(w * 300000000) AS window_start,
       make_timestamp((w + 1) * 300000000) AS window_end,
       count(*) AS rentals
FROM (SELECT provider, t // 300000 AS w FROM v
      WHERE event_type = 'TRIP_START' AND provider IS NOT NULL)
GROUP BY provider, w
