-- Hourly availability with formatted window bounds.
SELECT provider,
       availability,
       date_format(window_start, 'yyyy-MM-dd HH:mm:ss') AS window_start,
       date_format(window_end, 'yyyy-MM-dd HH:mm:ss') AS window_end
FROM hourly_availability
