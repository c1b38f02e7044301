-- Mean duration in minutes and distance per pickup zone and service.
SELECT service_type, pickup_locationid, pickup_zone, count(*) AS trips,
       avg((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0) AS avg_minutes,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_distance
FROM fact_trips
WHERE dropoff_datetime >= pickup_datetime
GROUP BY 1, 2, 3
