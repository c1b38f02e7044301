-- Service and times of every staged trip of the three services.
SELECT 'Green' AS service_type, pickup_datetime, dropoff_datetime FROM stg_green_tripdata
UNION ALL
SELECT 'Yellow', pickup_datetime, dropoff_datetime FROM stg_yellow_tripdata
UNION ALL
SELECT 'FHV', pickup_datetime, dropoff_datetime FROM stg_fhv_tripdata
