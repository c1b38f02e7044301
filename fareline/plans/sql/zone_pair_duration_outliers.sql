-- Trips lasting at least four times the median duration of their zone pair (pairs with 20+ trips).
WITH timed AS (
  SELECT *, (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS duration_minutes
  FROM fact_trips
  WHERE dropoff_datetime >= pickup_datetime
), pairs AS (
  SELECT service_type, pickup_locationid, dropoff_locationid, count(*) AS pair_trips,
         median(duration_minutes) AS pair_median_minutes
  FROM timed
  GROUP BY 1, 2, 3
  HAVING count(*) >= 20 AND median(duration_minutes) > 0
)
SELECT t.service_type, t.tripid, t.pickup_locationid, t.dropoff_locationid, t.pickup_datetime,
       t.duration_minutes, p.pair_median_minutes, p.pair_trips
FROM timed t
JOIN pairs p USING (service_type, pickup_locationid, dropoff_locationid)
WHERE t.duration_minutes >= 4 * p.pair_median_minutes
