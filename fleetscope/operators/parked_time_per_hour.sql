-- Parked milliseconds per provider and hour of the changelog row times.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
c AS (
    SELECT *, lead(t) OVER w AS e, lead(event_type) OVER w AS next_type
    FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END')
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY t, seq)
),
ends AS (
    SELECT c.*, t // 600000 AS c0,
           greatest(0, coalesce(e - 1, (SELECT max(t) FROM v)) // 600000 - t // 600000) AS n
    FROM c WHERE event_type = 'TRIP_END'
),
cut AS (SELECT ends.*, unnest(range(0, n + 1)) AS slice_no FROM ends),
sl AS (
    SELECT seq AS opened_by_seq, slice_no, vehicle_id, provider, location,
           greatest(t, (c0 + slice_no) * 600000) AS start_ms,
           CASE WHEN slice_no < n THEN (greatest(t, (c0 + slice_no) * 600000) // 600000 + 1) * 600000
                WHEN next_type = 'TRIP_START' THEN e END AS end_ms,
           (greatest(t, (c0 + slice_no) * 600000) // 600000 + 1) * 600000 AS sched_ms,
           CASE WHEN slice_no < n OR next_type = 'TRIP_START' THEN 'closed'
                WHEN next_type = 'TRIP_END' THEN 'superseded' ELSE 'open' END AS status
    FROM cut
),
notes AS (
    SELECT provider, start_ms AS at_ms, 0 AS ms FROM sl
    UNION ALL
    SELECT provider, end_ms AS at_ms, end_ms - start_ms AS ms FROM sl WHERE status = 'closed'
)
SELECT provider,
       make_timestamp(h * 3600000000) AS window_start,
       make_timestamp((h + 1) * 3600000000) AS window_end,
       sum(ms)::BIGINT AS parked_ms,
       sum(ms)::DOUBLE / 3600000 AS availability
FROM (SELECT provider, at_ms // 3600000 AS h, ms FROM notes WHERE provider IS NOT NULL)
GROUP BY provider, h
