-- Billed FHV revenue per pickup zone name and month; a trip's entries are joined one by one.
WITH entries AS (
  SELECT f.tripid, f.pickup_zone, f.service_type, date_trunc('month', f.pickup_datetime) AS m, b.*
  FROM fact_fhv_trips f LEFT JOIN fhv_fares b
  ON b.dispatching_base_num = f.dispatching_base_num AND b.pickup_datetime = f.pickup_datetime
), miles AS (
  SELECT pickup_zone, m, service_type, tripid, sum(CAST(trip_miles AS DECIMAL(38,9))) AS miles FROM entries GROUP BY ALL
), distances AS (
  SELECT pickup_zone, m, service_type, CAST(sum(miles) AS DOUBLE) / count(miles) AS mean FROM miles GROUP BY ALL
)
SELECT e.pickup_zone AS revenue_zone, CAST(e.m AS TIMESTAMP) AS revenue_month, e.service_type,
       sum(CAST(fare_amount AS DECIMAL(38,9))) AS revenue_monthly_fare,
       sum(CAST(tolls_amount AS DECIMAL(38,9))) AS revenue_monthly_tolls_amount,
       sum(CAST(tip_amount AS DECIMAL(38,9))) AS revenue_monthly_tip_amount,
       sum(CAST(total_amount AS DECIMAL(38,9))) AS revenue_monthly_total_amount,
       count(DISTINCT tripid) AS total_monthly_trips,
       count(DISTINCT CASE WHEN fare_id IS NOT NULL THEN tripid END) AS billed_monthly_trips,
       any_value(d.mean) AS avg_monthly_trip_distance
FROM entries e JOIN distances d ON d.pickup_zone = e.pickup_zone AND d.m = e.m AND d.service_type = e.service_type
GROUP BY 1, 2, 3
