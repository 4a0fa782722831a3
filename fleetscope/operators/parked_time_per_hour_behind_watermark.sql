-- Hourly parked milliseconds per provider for the hours a 30-second watermark has passed.
WITH v0 AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
hz AS (SELECT max(t) - 30000 AS h FROM v0),
v AS (SELECT * FROM v0 WHERE t <= (SELECT h FROM hz)),
c AS (
    SELECT *, lead(t) OVER w AS e, lead(event_type) OVER w AS next_type
    FROM v WHERE event_type IN ('TRIP_START', 'TRIP_END')
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY t, seq)
),
ends AS (
    SELECT c.*, t // 600000 AS c0,
           greatest(0, coalesce(e - 1, (SELECT h FROM hz)) // 600000 - t // 600000) AS n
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
changes AS (
    SELECT opened_by_seq, slice_no, 'open' AS row_kind, start_ms AS record_ms, vehicle_id, provider,
           location, start_ms, NULL::BIGINT AS end_ms, sched_ms, 0::BIGINT AS duration_ms
    FROM sl
    UNION ALL
    SELECT opened_by_seq, slice_no, 'closed', end_ms, vehicle_id, provider, location, start_ms,
           end_ms, sched_ms, end_ms - start_ms
    FROM sl WHERE status = 'closed'
)
SELECT provider,
       make_timestamp(hr * 3600000000) AS window_start,
       make_timestamp((hr + 1) * 3600000000) AS window_end,
       sum(duration_ms)::BIGINT AS parked_ms,
       sum(duration_ms)::DOUBLE / 3600000 AS availability
FROM (SELECT provider, record_ms // 3600000 AS hr, duration_ms FROM changes WHERE provider IS NOT NULL)
WHERE (hr + 1) * 3600000 <= (SELECT h FROM hz)
GROUP BY provider, hr
