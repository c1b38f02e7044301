-- Trips and revenue per ordered zone pair and service.
SELECT service_type, pickup_locationid, dropoff_locationid, count(*) AS trips,
       sum(total_amount) AS total_amount
FROM fact_trips
GROUP BY 1, 2, 3
