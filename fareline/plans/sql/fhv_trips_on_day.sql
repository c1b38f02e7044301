-- FHV trip records picked up on 2021-06-15.
SELECT count(*) AS trips FROM fhv_tripdata WHERE CAST(pickup_datetime AS DATE) = DATE '2021-06-15'
