-- Events whose whole payload arrived under two or more seq numbers.
SELECT min(seq) AS first_seq, vehicle_id, make_timestamp(epoch_us(event_time)) AS event_time,
       provider, location, event_type, new_state, count(*) - 1 AS copies
FROM (SELECT DISTINCT ON (seq) * FROM vehicle_events)
GROUP BY vehicle_id, event_time, provider, location, event_type, new_state
HAVING count(*) >= 2
