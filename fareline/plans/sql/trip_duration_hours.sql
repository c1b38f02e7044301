-- Every FHV trip's signed duration in hours.
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       (epoch(dropOff_datetime) - epoch(pickup_datetime)) / 3600.0 AS trip_hours
FROM fhv_tripdata
