-- Negative, zero, over-a-day and missing durations per service and pickup month.
WITH trips AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pu, lpep_dropoff_datetime AS dro FROM green_tripdata
  UNION ALL SELECT 'Yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_tripdata
  UNION ALL SELECT 'FHV', pickup_datetime, dropOff_datetime FROM fhv_tripdata
)
SELECT service_type, CAST(date_trunc('month', pu) AS DATE) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE dro < pu) AS negative_trips,
       count(*) FILTER (WHERE dro = pu) AS zero_trips,
       count(*) FILTER (WHERE dro > pu + INTERVAL 24 HOUR) AS over_day_trips,
       count(*) FILTER (WHERE dro IS NULL) AS missing_dropoff
FROM trips
GROUP BY 1, 2
