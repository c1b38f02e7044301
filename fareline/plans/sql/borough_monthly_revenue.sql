-- Trips and revenue per pickup borough, month and service.
SELECT pickup_borough, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type, count(*) AS trips, sum(total_amount) AS total_amount,
       sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount
FROM fact_trips
GROUP BY 1, 2, 3
