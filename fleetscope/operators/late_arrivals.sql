-- Valid events behind the watermark: largest event time of earlier seq minus 30 seconds.
WITH v AS (
    SELECT *, epoch_us(event_time) // 1000 AS t
    FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
),
w AS (
    SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS wm
    FROM v
)
SELECT seq, vehicle_id, provider, make_timestamp(t * 1000) AS event_time,
       make_timestamp(wm * 1000) AS watermark, (wm - t)::BIGINT AS lateness_ms
FROM w WHERE t < wm
