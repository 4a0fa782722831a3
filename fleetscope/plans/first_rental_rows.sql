-- The first 11 rentals rows in window order, with formatted bounds.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT provider, rentals,
       strftime(make_timestamp(w * 300000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((w + 1) * 300000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT provider, t // 300000 AS w, count(*) AS rentals
      FROM v WHERE event_type = 'TRIP_START' AND provider IS NOT NULL
      GROUP BY provider, w)
ORDER BY w, provider
LIMIT 11
