-- Green lake rows of 2019-2021, year and month from the file name.
SELECT CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'VendorID') > 0 THEN fields[list_position(header, 'VendorID')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'VendorID') > 0 THEN fields[list_position(header, 'VendorID')] END, '') AS DOUBLE) END AS VendorID,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'lpep_pickup_datetime') > 0 THEN fields[list_position(header, 'lpep_pickup_datetime')] END, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'lpep_pickup_datetime') > 0 THEN fields[list_position(header, 'lpep_pickup_datetime')] END, '') AS TIMESTAMP) END AS lpep_pickup_datetime,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'lpep_dropoff_datetime') > 0 THEN fields[list_position(header, 'lpep_dropoff_datetime')] END, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'lpep_dropoff_datetime') > 0 THEN fields[list_position(header, 'lpep_dropoff_datetime')] END, '') AS TIMESTAMP) END AS lpep_dropoff_datetime,
       nullif(CASE WHEN list_position(header, 'store_and_fwd_flag') > 0 THEN fields[list_position(header, 'store_and_fwd_flag')] END, '') AS store_and_fwd_flag,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'RatecodeID') > 0 THEN fields[list_position(header, 'RatecodeID')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'RatecodeID') > 0 THEN fields[list_position(header, 'RatecodeID')] END, '') AS DOUBLE) END AS RatecodeID,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'PULocationID') > 0 THEN fields[list_position(header, 'PULocationID')] END, ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(nullif(CASE WHEN list_position(header, 'PULocationID') > 0 THEN fields[list_position(header, 'PULocationID')] END, ''), '^-?[0-9]+') AS BIGINT) END AS PULocationID,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'DOLocationID') > 0 THEN fields[list_position(header, 'DOLocationID')] END, ''), '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(nullif(CASE WHEN list_position(header, 'DOLocationID') > 0 THEN fields[list_position(header, 'DOLocationID')] END, ''), '^-?[0-9]+') AS BIGINT) END AS DOLocationID,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'passenger_count') > 0 THEN fields[list_position(header, 'passenger_count')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'passenger_count') > 0 THEN fields[list_position(header, 'passenger_count')] END, '') AS DOUBLE) END AS passenger_count,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'trip_distance') > 0 THEN fields[list_position(header, 'trip_distance')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'trip_distance') > 0 THEN fields[list_position(header, 'trip_distance')] END, '') AS DOUBLE) END AS trip_distance,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'fare_amount') > 0 THEN fields[list_position(header, 'fare_amount')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'fare_amount') > 0 THEN fields[list_position(header, 'fare_amount')] END, '') AS DOUBLE) END AS fare_amount,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'extra') > 0 THEN fields[list_position(header, 'extra')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'extra') > 0 THEN fields[list_position(header, 'extra')] END, '') AS DOUBLE) END AS extra,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'mta_tax') > 0 THEN fields[list_position(header, 'mta_tax')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'mta_tax') > 0 THEN fields[list_position(header, 'mta_tax')] END, '') AS DOUBLE) END AS mta_tax,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'tip_amount') > 0 THEN fields[list_position(header, 'tip_amount')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'tip_amount') > 0 THEN fields[list_position(header, 'tip_amount')] END, '') AS DOUBLE) END AS tip_amount,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'tolls_amount') > 0 THEN fields[list_position(header, 'tolls_amount')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'tolls_amount') > 0 THEN fields[list_position(header, 'tolls_amount')] END, '') AS DOUBLE) END AS tolls_amount,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'ehail_fee') > 0 THEN fields[list_position(header, 'ehail_fee')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'ehail_fee') > 0 THEN fields[list_position(header, 'ehail_fee')] END, '') AS DOUBLE) END AS ehail_fee,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'improvement_surcharge') > 0 THEN fields[list_position(header, 'improvement_surcharge')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'improvement_surcharge') > 0 THEN fields[list_position(header, 'improvement_surcharge')] END, '') AS DOUBLE) END AS improvement_surcharge,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'total_amount') > 0 THEN fields[list_position(header, 'total_amount')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'total_amount') > 0 THEN fields[list_position(header, 'total_amount')] END, '') AS DOUBLE) END AS total_amount,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'payment_type') > 0 THEN fields[list_position(header, 'payment_type')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'payment_type') > 0 THEN fields[list_position(header, 'payment_type')] END, '') AS DOUBLE) END AS payment_type,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'trip_type') > 0 THEN fields[list_position(header, 'trip_type')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'trip_type') > 0 THEN fields[list_position(header, 'trip_type')] END, '') AS DOUBLE) END AS trip_type,
       CASE WHEN regexp_full_match(nullif(CASE WHEN list_position(header, 'congestion_surcharge') > 0 THEN fields[list_position(header, 'congestion_surcharge')] END, ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nullif(CASE WHEN list_position(header, 'congestion_surcharge') > 0 THEN fields[list_position(header, 'congestion_surcharge')] END, '') AS DOUBLE) END AS congestion_surcharge,
       CAST(regexp_extract(file_name, '_tripdata_([0-9]{4})-', 1) AS INTEGER) AS year,
       CAST(regexp_extract(file_name, '_tripdata_[0-9]{4}-([0-9]{2})', 1) AS INTEGER) AS month
FROM csv_line_fields
WHERE file_name LIKE 'green\_%' ESCAPE '\' AND line <> '' AND n_fields <= n_header
  AND CAST(regexp_extract(file_name, '_tripdata_([0-9]{4})-', 1) AS INTEGER) IN (2019, 2020, 2021)
  AND CAST(regexp_extract(file_name, '_tripdata_[0-9]{4}-([0-9]{2})', 1) AS INTEGER) IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
