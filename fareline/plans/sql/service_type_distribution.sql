-- Trips per service and each service's share of all fact trips.
SELECT service_type, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS trip_share
FROM fact_trips
GROUP BY 1
