-- Columns, SQL type names and row counts of the raw trip tables.
SELECT c.table_name, CAST(c.column_index AS INTEGER) AS column_position, c.column_name,
       CASE c.data_type WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(c.data_type) END AS data_type,
       r.row_count
FROM duckdb_columns() c
JOIN (
  SELECT 'green_tripdata' AS table_name, count(*) AS row_count FROM green_tripdata
  UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_tripdata
  UNION ALL SELECT 'fhv_tripdata', count(*) FROM fhv_tripdata
) r ON c.table_name = r.table_name
