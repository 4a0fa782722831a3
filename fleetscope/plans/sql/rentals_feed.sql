-- Consume the rentals table with formatted window bounds, stopping after a few rows.
SELECT provider,
       rentals,
       date_format(window_start, 'yyyy-MM-dd HH:mm:ss') AS window_start,
       date_format(window_end, 'yyyy-MM-dd HH:mm:ss') AS window_end
FROM rentals_by_provider
ORDER BY rentals_by_provider.window_start, provider
LIMIT 11
