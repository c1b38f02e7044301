-- Green trip records on 2019-01-01 with two and with three passengers.
SELECT c.passenger_count, count(g.passenger_count) AS trips
FROM (VALUES (CAST(2 AS BIGINT)), (CAST(3 AS BIGINT))) AS c(passenger_count)
LEFT JOIN green_tripdata g
  ON g.passenger_count = c.passenger_count
 AND CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-01-01'
GROUP BY c.passenger_count
