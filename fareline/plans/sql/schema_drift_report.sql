-- Header positions whose name or inferred type differs between a service's files.
SELECT service, column_position, names, types, files
FROM (
  SELECT regexp_extract(file_name, '^(.*?)_tripdata_', 1) AS service, column_position,
         list_sort(list_distinct(list(column_name))) AS names,
         list_sort(list_distinct(list(inferred_type) FILTER (WHERE inferred_type <> 'null'))) AS types,
         count(*) AS files
  FROM csv_sample_schema
  GROUP BY 1, 2
) g
WHERE len(names) > 1 OR len(types) > 1
