-- Fact totals against revenue totals per service and month.
SELECT coalesce(f.service_type, r.service_type) AS service_type,
       coalesce(f.revenue_month, r.revenue_month) AS revenue_month,
       f.fact_trips, f.fact_total, r.revenue_trips, r.revenue_total,
       (f.fact_trips IS NOT DISTINCT FROM r.revenue_trips
        AND f.fact_total IS NOT DISTINCT FROM r.revenue_total) AS balanced
FROM (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
         count(*) AS fact_trips, sum(total_amount) AS fact_total
  FROM fact_trips GROUP BY 1, 2
) f
FULL OUTER JOIN (
  SELECT service_type, revenue_month, CAST(sum(total_monthly_trips) AS BIGINT) AS revenue_trips,
         sum(revenue_monthly_total_amount) AS revenue_total
  FROM dim_monthly_zone_revenue GROUP BY 1, 2
) r ON f.service_type = r.service_type AND f.revenue_month = r.revenue_month
