-- Monthly trips and revenue per zone and service beside those a year earlier.
WITH r AS (
  SELECT revenue_zone AS z, revenue_month AS m, service_type AS s, total_monthly_trips AS trips,
         revenue_monthly_total_amount AS total FROM dim_monthly_zone_revenue
), keys AS (
  SELECT z, m, s FROM r
  UNION SELECT z, m + INTERVAL 1 YEAR, s FROM r WHERE (m + INTERVAL 1 YEAR, s) IN (SELECT (m, s) FROM r)
), sides AS (
  SELECT k.z, k.m, k.s, coalesce(a.trips, 0) AS trips, coalesce(b.trips, 0) AS trips_ago,
         CASE WHEN a.z IS NULL THEN 0 ELSE a.total END AS total, CASE WHEN b.z IS NULL THEN 0 ELSE b.total END AS total_ago
  FROM keys k LEFT JOIN r a ON a.z = k.z AND a.m = k.m AND a.s = k.s
  LEFT JOIN r b ON b.z = k.z AND b.m + INTERVAL 1 YEAR = k.m AND b.s = k.s
)
SELECT z AS revenue_zone, m AS revenue_month, s AS service_type, trips, trips_ago AS trips_year_ago,
       CAST(trips AS DOUBLE) / nullif(trips_ago, 0) AS trips_ratio, total AS total_amount,
       total_ago AS total_amount_year_ago, CAST(total AS DOUBLE) / nullif(CAST(total_ago AS DOUBLE), 0) AS revenue_ratio
FROM sides
