-- Lines per raw file, header and empty lines included.
SELECT file_name, count(*) AS lines FROM trip_csv_lines GROUP BY file_name
