-- Unbilled FHV trips and stray billing entries per dispatching base and month.
WITH trips AS (
  SELECT t.dispatching_base_num AS b, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS m, count(*) AS trips,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fhv_fares f WHERE f.dispatching_base_num = t.dispatching_base_num
                                            AND f.pickup_datetime = t.pickup_datetime)) AS unbilled
  FROM stg_fhv_tripdata t GROUP BY 1, 2
), marked AS (
  SELECT *, EXISTS (SELECT 1 FROM stg_fhv_tripdata t WHERE f.dispatching_base_num = t.dispatching_base_num
                    AND f.pickup_datetime = t.pickup_datetime) AS known FROM fhv_fares f
), bills AS (
  SELECT dispatching_base_num AS b, CAST(date_trunc('month', pickup_datetime) AS DATE) AS m, count(*) AS entries,
         count(*) FILTER (WHERE NOT known) AS stray,
         sum(CAST(total_amount AS DECIMAL(38,9))) FILTER (WHERE NOT known) AS amount
  FROM marked GROUP BY 1, 2
)
SELECT coalesce(trips.b, bills.b) AS dispatching_base_num, coalesce(trips.m, bills.m) AS bill_month,
       coalesce(trips, 0) AS trips, coalesce(unbilled, 0) AS unbilled_trips, coalesce(entries, 0) AS entries,
       coalesce(stray, 0) AS stray_entries, amount AS stray_amount
FROM trips FULL JOIN bills ON trips.b IS NOT DISTINCT FROM bills.b AND trips.m = bills.m
