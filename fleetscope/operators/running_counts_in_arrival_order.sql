-- Running rental and return counts per provider in seq order.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT seq, kind, provider,
       row_number() OVER (PARTITION BY kind, provider ORDER BY seq) AS running_count
FROM (SELECT seq, provider,
             CASE event_type WHEN 'TRIP_START' THEN 'rentals' ELSE 'returns' END AS kind
      FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END') AND provider IS NOT NULL)
