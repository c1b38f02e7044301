-- Staged FHV trips: nothing filtered, one row per (base, pickup time), a null base
-- being its own group, the first by the other output columns ascending with nulls last.
SELECT tripid, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime, sr_flag,
       dispatching_base_num, affiliated_base_number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY base_key, pickup_key
    ORDER BY pickup_locationid ASC NULLS LAST, dropoff_locationid ASC NULLS LAST,
             dropoff_datetime ASC NULLS LAST, sr_flag ASC NULLS LAST, affiliated_base_number ASC NULLS LAST
  ) AS rn
  FROM (
    SELECT dispatching_base_num AS base_key, pickup_datetime AS pickup_key,
      md5(coalesce(dispatching_base_num, '') || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
      CAST(PULocationID AS BIGINT) AS pickup_locationid,
      CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
      pickup_datetime,
      dropOff_datetime AS dropoff_datetime,
      SR_Flag AS sr_flag,
      dispatching_base_num,
      Affiliated_base_number AS affiliated_base_number
    FROM fhv_tripdata
  ) typed
) ranked
WHERE rn = 1
