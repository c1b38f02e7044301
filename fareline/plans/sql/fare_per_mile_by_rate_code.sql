-- Fare per mile per service, rate code and month, over trips with a positive distance.
SELECT service_type, ratecodeid, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       count(*) AS trips, sum(fare_amount) AS fare_amount, sum(trip_distance) AS trip_distance,
       CAST(sum(fare_amount) AS DOUBLE) / CAST(sum(trip_distance) AS DOUBLE) AS fare_per_mile
FROM fact_trips
WHERE trip_distance > 0
GROUP BY 1, 2, 3
