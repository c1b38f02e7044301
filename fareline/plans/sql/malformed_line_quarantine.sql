-- Data lines that are empty or whose field count differs from the header's.
SELECT file_name, line_no,
       CASE WHEN line = '' THEN 'empty' WHEN n_fields > n_header THEN 'surplus_fields'
            ELSE 'missing_fields' END AS reason,
       CAST(n_fields AS INTEGER) AS fields, CAST(n_header AS INTEGER) AS expected, line
FROM csv_line_fields
WHERE line = '' OR n_fields <> n_header
