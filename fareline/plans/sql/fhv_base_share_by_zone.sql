-- Each dispatching base's share of FHV pickups per pickup zone and month.
SELECT pickup_locationid, pickup_zone, trip_month, dispatching_base_num, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY pickup_locationid, trip_month) AS trip_share
FROM (
  SELECT pickup_locationid, pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS trip_month,
         dispatching_base_num, count(*) AS trips
  FROM fact_fhv_trips
  GROUP BY 1, 2, 3, 4
) c
