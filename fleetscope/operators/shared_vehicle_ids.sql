-- Vehicle ids reported by two or more providers.
SELECT vehicle_id,
       list_sort(list(DISTINCT provider) FILTER (WHERE provider IS NOT NULL)) AS providers,
       count(DISTINCT seq) AS events
FROM vehicle_events
GROUP BY vehicle_id
HAVING count(DISTINCT provider) >= 2
