-- Running rental count per provider in (event time, seq) order.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT seq, provider, make_timestamp(t * 1000) AS record_time,
       row_number() OVER (PARTITION BY provider ORDER BY t, seq) AS running_count
FROM v WHERE event_type = 'TRIP_START' AND provider IS NOT NULL
