-- Received rows, replays and missing fields per provider (null provider as its own row).
WITH d AS (
    SELECT provider, seq, count(*) AS n,
           bool_or(event_time IS NULL) AS no_time,
           bool_or(event_type IS NULL) AS no_type,
           bool_or(location IS NULL OR location.latitude IS NULL OR location.longitude IS NULL) AS no_location,
           bool_or(new_state IS NULL) AS no_state
    FROM vehicle_events GROUP BY provider, seq
)
SELECT provider, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS replayed,
       count(*) AS distinct_seq,
       count(*) FILTER (WHERE no_time) AS null_time,
       count(*) FILTER (WHERE no_type) AS null_type,
       count(*) FILTER (WHERE no_location) AS null_location,
       count(*) FILTER (WHERE no_state) AS null_state,
       count(*) FILTER (WHERE no_time OR no_type) AS invalid
FROM d GROUP BY provider
