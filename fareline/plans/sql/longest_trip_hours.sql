-- Longest FHV duration in hours among trips with both timestamps.
SELECT max(epoch(dropOff_datetime) - epoch(pickup_datetime)) / 3600.0 AS max_trip_hours
FROM fhv_tripdata
WHERE pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL
