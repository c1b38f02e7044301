-- FHV pickups per calendar day and pickup id.
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips
FROM fhv_tripdata
GROUP BY 1, 2
