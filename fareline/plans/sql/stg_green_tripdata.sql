-- Staged green trips: vendor required, one row per (vendor, pickup time),
-- the first by the other output columns ascending with nulls last.
SELECT tripid, vendorid, ratecodeid, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, payment_type_description, congestion_surcharge
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_key, pickup_key
    ORDER BY ratecodeid ASC NULLS LAST, pickup_locationid ASC NULLS LAST, dropoff_locationid ASC NULLS LAST, dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, payment_type_description ASC NULLS LAST, congestion_surcharge ASC NULLS LAST
  ) AS rn
  FROM (
    SELECT VendorID AS vendor_key, lpep_pickup_datetime AS pickup_key,
      md5(CAST(CAST(round(VendorID) AS BIGINT) AS VARCHAR) || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
      CAST(round(VendorID) AS BIGINT) AS vendorid,
      CAST(round(RatecodeID) AS BIGINT) AS ratecodeid,
      CAST(round(PULocationID) AS BIGINT) AS pickup_locationid,
      CAST(round(DOLocationID) AS BIGINT) AS dropoff_locationid,
      lpep_pickup_datetime AS pickup_datetime,
      lpep_dropoff_datetime AS dropoff_datetime,
      store_and_fwd_flag,
      CAST(round(passenger_count) AS BIGINT) AS passenger_count,
      CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
      CAST(round(trip_type) AS BIGINT) AS trip_type,
      CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
      CAST(extra AS DECIMAL(38,9)) AS extra,
      CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
      CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
      CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
      CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
      CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
      CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
      CAST(round(payment_type) AS BIGINT) AS payment_type,
      CASE CAST(round(payment_type) AS BIGINT) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
      END AS payment_type_description,
      CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
    FROM green_tripdata
    WHERE VendorID IS NOT NULL
  ) typed
) ranked
WHERE rn = 1
