-- The three busiest pickup zones per month and service.
SELECT service_type, revenue_month, CAST(zone_rank AS INTEGER) AS zone_rank, pickup_locationid,
       pickup_zone, trips
FROM (
  SELECT *, row_number() OVER (PARTITION BY service_type, revenue_month
                               ORDER BY trips DESC, pickup_locationid ASC) AS zone_rank
  FROM (
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
           pickup_locationid, pickup_zone, count(*) AS trips
    FROM fact_trips
    GROUP BY 1, 2, 3, 4
  ) c
) r
WHERE zone_rank <= 3
