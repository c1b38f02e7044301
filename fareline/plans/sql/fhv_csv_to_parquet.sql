-- FHV data lines bound by position to the declared schema.
SELECT nullif(fields[1], '') AS dispatching_base_num,
       CASE WHEN regexp_full_match(nullif(fields[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(fields[2], '') AS TIMESTAMP) END AS pickup_datetime,
       CASE WHEN regexp_full_match(nullif(fields[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(fields[3], '') AS TIMESTAMP) END AS dropoff_datetime,
       CASE WHEN regexp_full_match(nullif(fields[4], ''), '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(nullif(fields[4], ''), '^-?[0-9]+') AS INTEGER) END AS PULocationID,
       CASE WHEN regexp_full_match(nullif(fields[5], ''), '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(nullif(fields[5], ''), '^-?[0-9]+') AS INTEGER) END AS DOLocationID,
       nullif(fields[6], '') AS SR_Flag,
       nullif(fields[7], '') AS Affiliated_base_number
FROM (SELECT string_split(line, ',') AS fields FROM trip_csv_lines
      WHERE file_name LIKE 'fhv\_%' ESCAPE '\' AND line_no > 1 AND line <> '') t
