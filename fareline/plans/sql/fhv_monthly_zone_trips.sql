-- FHV fact trips, shared rides and distinct bases per pickup zone name and month.
SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS trip_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = '1') AS shared_trips,
       count(DISTINCT dispatching_base_num) AS bases
FROM fact_fhv_trips
GROUP BY 1, 2
