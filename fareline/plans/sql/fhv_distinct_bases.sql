-- Distinct affiliated base numbers, compared exactly, null included.
SELECT DISTINCT Affiliated_base_number AS affiliated_base_number FROM fhv_tripdata
