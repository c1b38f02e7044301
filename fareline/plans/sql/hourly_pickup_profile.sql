-- Staged trips per service, ISO weekday (1 Monday) and hour of pickup.
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS pickup_weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM staged_trip_times
GROUP BY 1, 2, 3
