-- Most trips under way at once per service and day: at each moment a trip starts or the day begins.
WITH trips AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM staged_trip_times
  WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
), changes AS (
  SELECT service_type, CAST(p AS DATE) AS trip_day, p AS moment, 1 AS step FROM trips
  UNION ALL SELECT service_type, CAST(d AS DATE), d, -1 FROM trips WHERE CAST(d AS TIMESTAMP) > CAST(CAST(d AS DATE) AS TIMESTAMP)
  UNION ALL SELECT service_type, CAST(d AS DATE), CAST(CAST(d AS DATE) AS TIMESTAMP), 1 FROM trips
  WHERE CAST(d AS DATE) > CAST(p AS DATE) AND CAST(d AS TIMESTAMP) > CAST(CAST(d AS DATE) AS TIMESTAMP)
), moments AS (
  SELECT service_type, trip_day, moment, sum(sum(step)) OVER (PARTITION BY service_type, trip_day ORDER BY moment) AS n
  FROM changes GROUP BY service_type, trip_day, moment
)
SELECT service_type, trip_day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at
FROM moments QUALIFY row_number() OVER (PARTITION BY service_type, trip_day ORDER BY n DESC, moment) = 1
