-- Tip rate of card-paid trips per pickup zone and service.
SELECT service_type, pickup_locationid, pickup_zone, trips, tip_amount, fare_amount,
       CASE WHEN fare_amount IS NOT NULL AND fare_amount <> 0
            THEN CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END AS tip_rate
FROM (
  SELECT service_type, pickup_locationid, pickup_zone, count(*) AS trips,
         sum(tip_amount) AS tip_amount, sum(fare_amount) AS fare_amount
  FROM fact_trips
  WHERE payment_type = 1
  GROUP BY 1, 2, 3
) t
