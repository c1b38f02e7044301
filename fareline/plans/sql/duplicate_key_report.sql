-- Trip keys held by two or more raw rows, with total and distinct row counts.
SELECT 'Green' AS service_type, CAST(CAST(round(VendorID) AS BIGINT) AS VARCHAR) AS key_value,
       lpep_pickup_datetime AS pickup_datetime, count(*) AS rows,
       count(DISTINCT g) AS distinct_rows
FROM green_tripdata g WHERE VendorID IS NOT NULL
GROUP BY VendorID, lpep_pickup_datetime HAVING count(*) >= 2
UNION ALL
SELECT 'Yellow', CAST(CAST(round(VendorID) AS BIGINT) AS VARCHAR), tpep_pickup_datetime,
       count(*), count(DISTINCT y)
FROM yellow_tripdata y WHERE VendorID IS NOT NULL
GROUP BY VendorID, tpep_pickup_datetime HAVING count(*) >= 2
UNION ALL
SELECT 'FHV', dispatching_base_num, pickup_datetime, count(*), count(DISTINCT f)
FROM fhv_tripdata f
GROUP BY dispatching_base_num, pickup_datetime HAVING count(*) >= 2
