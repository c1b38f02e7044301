-- Deliveries, arrival times, lateness and landing of each delivered file.
SELECT a.file_name, a.service, a.period, a.deliveries, a.first_arrived_at, a.last_arrived_at,
       CAST(floor((epoch(a.first_arrived_at) - epoch(CAST(a.period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late,
       l.data_lines IS NOT NULL AS landed, coalesce(l.data_lines, 0) AS data_lines
FROM (
  SELECT file_name, min(service) AS service, min(period) AS period, count(*) AS deliveries,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM file_arrivals GROUP BY file_name
) a
LEFT JOIN (
  SELECT file_name, count(*) FILTER (WHERE line_no <> 1) AS data_lines
  FROM trip_csv_lines GROUP BY file_name
) l ON a.file_name = l.file_name
