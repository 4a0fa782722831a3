-- Rentals per provider per 5-minute tumbling window over the events relation.
SELECT provider,
       count(*) AS rentals,
       window.start AS window_start,
       window.end AS window_end
FROM events_stream
WHERE type = 'TRIP_START' AND eventTime IS NOT NULL AND provider IS NOT NULL
GROUP BY provider, window(timestamp_millis(eventTime), '5 minutes')
