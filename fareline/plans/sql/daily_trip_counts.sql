-- Staged trips per service and pickup day.
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
FROM staged_trip_times
GROUP BY 1, 2
