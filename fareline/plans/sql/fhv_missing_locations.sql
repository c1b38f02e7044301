-- FHV trip records with neither location.
SELECT count(*) AS trips FROM fhv_tripdata WHERE PULocationID IS NULL AND DOLocationID IS NULL
