-- Staged FHV trips and shared rides per base and pickup month.
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = '1') AS shared_trips
FROM stg_fhv_tripdata
GROUP BY 1, 2
