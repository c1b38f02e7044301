-- Trips, revenue, mean fare, distance and duration, and card share per service and month.
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       count(*) AS trips, sum(total_amount) AS total_amount,
       CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_distance,
       avg((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0) AS avg_minutes,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS DOUBLE) / count(*) AS card_share
FROM fact_trips
GROUP BY 1, 2
