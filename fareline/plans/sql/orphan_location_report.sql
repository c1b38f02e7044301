-- Location ids missing from the zone lookup, per service and trip end.
WITH ends AS (
  SELECT 'Green' AS service_type, 'pickup' AS trip_end, CAST(PULocationID AS BIGINT) AS locationid FROM green_tripdata
  UNION ALL SELECT 'Green', 'dropoff', CAST(DOLocationID AS BIGINT) FROM green_tripdata
  UNION ALL SELECT 'Yellow', 'pickup', CAST(PULocationID AS BIGINT) FROM yellow_tripdata
  UNION ALL SELECT 'Yellow', 'dropoff', CAST(DOLocationID AS BIGINT) FROM yellow_tripdata
  UNION ALL SELECT 'FHV', 'pickup', CAST(PULocationID AS BIGINT) FROM fhv_tripdata
  UNION ALL SELECT 'FHV', 'dropoff', CAST(DOLocationID AS BIGINT) FROM fhv_tripdata
)
SELECT service_type, trip_end, locationid, count(*) AS rows
FROM ends
WHERE locationid IS NOT NULL
  AND locationid NOT IN (SELECT LocationID FROM taxi_zone_lookup)
GROUP BY 1, 2, 3
