-- Parked vehicles counted at every arrival and every midnight; the largest count of each day.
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
parked AS (SELECT provider, s, e FROM spans WHERE event_type = 'TRIP_END' AND provider IS NOT NULL AND e > s),
moments AS (
    SELECT provider, s AS t FROM parked
    UNION
    SELECT provider, unnest(range(s // 86400000 + 1, (e - 1) // 86400000 + 1)) * 86400000 FROM parked
),
counted AS (
    SELECT m.provider, m.t, count(*) AS n
    FROM moments m JOIN parked p ON p.provider = m.provider AND p.s <= m.t AND m.t < p.e GROUP BY ALL
)
SELECT provider, make_timestamp(t // 86400000 * 86400000000)::DATE AS day, max(n) AS peak,
       make_timestamp(arg_max(t, (n, -t)) * 1000) AS peak_from
FROM counted GROUP BY provider, t // 86400000
