-- FHV trips with their pickup date.
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_tripdata
