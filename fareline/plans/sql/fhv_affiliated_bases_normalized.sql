-- Clean affiliated base numbers (trimmed of white space, upper case) with spellings and trips.
SELECT clean AS affiliated_base_number, count(DISTINCT Affiliated_base_number) AS spellings,
       count(*) AS trips
FROM (
  SELECT Affiliated_base_number,
         upper(regexp_replace(Affiliated_base_number, '^\s+|\s+$', '', 'g')) AS clean
  FROM fhv_tripdata
  WHERE Affiliated_base_number IS NOT NULL
) t
WHERE clean <> ''
GROUP BY clean
