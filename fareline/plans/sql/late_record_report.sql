-- Loadable lines per file, and those whose pickup lies outside the file's month.
SELECT file_name, file_month, count(*) AS data_rows,
       count(*) FILTER (WHERE pickup < CAST(file_month AS TIMESTAMP)) AS early_rows,
       count(*) FILTER (WHERE pickup >= CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS future_rows,
       count(*) FILTER (WHERE pickup IS NULL) AS bad_pickup_rows
FROM (
  SELECT file_name,
         make_date(CAST(regexp_extract(file_name, '_tripdata_([0-9]{4})-', 1) AS INTEGER),
                   CAST(regexp_extract(file_name, '_tripdata_[0-9]{4}-([0-9]{2})', 1) AS INTEGER), 1) AS file_month,
         CASE WHEN regexp_full_match(nullif(fields[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS pickup
  FROM csv_line_fields
  WHERE line <> '' AND n_fields <= n_header
) t
GROUP BY 1, 2
