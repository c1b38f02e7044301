-- FHV trips with known zones at both ends.
SELECT t.tripid, 'FHV' AS service_type, t.sr_flag,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.dispatching_base_num, t.affiliated_base_number
FROM stg_fhv_tripdata t
JOIN dim_zones pz ON t.pickup_locationid = pz.locationid AND pz.borough <> 'Unknown'
JOIN dim_zones dz ON t.dropoff_locationid = dz.locationid AND dz.borough <> 'Unknown'
