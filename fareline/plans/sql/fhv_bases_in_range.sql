-- Distinct affiliated bases with pickups from 2019-03-01 to 2019-03-31.
SELECT DISTINCT Affiliated_base_number AS affiliated_base_number
FROM fhv_tripdata
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
