-- Rentals and returns per provider and 5-minute window, as one long table.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT kind, provider,
       make_timestamp(w * 300000000) AS window_start,
       make_timestamp((w + 1) * 300000000) AS window_end,
       count(*) AS n
FROM (SELECT CASE event_type WHEN 'TRIP_START' THEN 'rentals' ELSE 'returns' END AS kind,
             provider, t // 300000 AS w
      FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END') AND provider IS NOT NULL)
GROUP BY kind, provider, w
