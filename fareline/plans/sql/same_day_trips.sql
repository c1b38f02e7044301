-- Green trip records that start and end on 2019-01-15.
SELECT count(*) AS trips
FROM green_tripdata
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-15'
  AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2019-01-15'
