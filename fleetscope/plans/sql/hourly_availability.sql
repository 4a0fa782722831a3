-- Parked milliseconds per provider and epoch hour of the record time, over
-- published parking records; a missing duration counts as 0.
SELECT provider,
       window.start AS window_start,
       window.end AS window_end,
       CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS parked_ms,
       CAST(sum(coalesce(duration_ms, 0)) AS DOUBLE) / 3600000 AS availability
FROM parking_stream
WHERE provider IS NOT NULL
GROUP BY provider, window(record_time, '1 hour')
