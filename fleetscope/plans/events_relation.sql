-- Events under the stream's field names, one row per seq.
SELECT seq, vehicle_id AS id, epoch_us(event_time) // 1000 AS eventTime, provider, location,
       event_type AS type, new_state AS newState
FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
