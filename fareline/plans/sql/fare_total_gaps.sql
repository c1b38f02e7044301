-- Trips per service, month and difference between a trip's total and its itemised charges.
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       total_amount - coalesce(fare_amount, 0) - coalesce(extra, 0) - coalesce(mta_tax, 0) - coalesce(tip_amount, 0)
       - coalesce(tolls_amount, 0) - coalesce(ehail_fee, 0) - coalesce(improvement_surcharge, 0)
       - coalesce(congestion_surcharge, 0) AS gap, count(*) AS trips
FROM fact_trips WHERE total_amount IS NOT NULL GROUP BY 1, 2, 3
