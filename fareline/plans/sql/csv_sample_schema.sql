-- Inferred type of each header column from the first 1,000 data lines of each file.
WITH header_columns AS (
  SELECT file_name, CAST(generate_subscripts(string_split(line, ','), 1) AS INTEGER) AS column_position,
         unnest(string_split(line, ',')) AS column_name
  FROM trip_csv_lines WHERE line_no = 1
), sample_values AS (
  SELECT file_name, CAST(generate_subscripts(fields, 1) AS INTEGER) AS column_position,
         unnest(fields) AS value
  FROM csv_line_fields
  WHERE line_no <= 1001 AND line <> '' AND n_fields = n_header
), stats AS (
  SELECT file_name, column_position,
         bool_and(regexp_full_match(value, '-?[0-9]+')) AS all_int,
         bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS all_number,
         bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
           AS all_timestamp
  FROM sample_values WHERE value <> ''
  GROUP BY 1, 2
)
SELECT h.file_name, h.column_position, h.column_name,
       CASE WHEN s.all_int IS NULL THEN 'null' WHEN s.all_int THEN 'bigint'
            WHEN s.all_number THEN 'double' WHEN s.all_timestamp THEN 'timestamp' ELSE 'string' END
         AS inferred_type
FROM header_columns h
LEFT JOIN stats s ON h.file_name = s.file_name AND h.column_position = s.column_position
