-- Zone name of the busiest FHV pickup id, counted before joining; no row for a null id.
SELECT z.Zone
FROM (
  SELECT PULocationID, count(1) AS trips
  FROM fhv_tripdata
  GROUP BY PULocationID
  ORDER BY trips DESC, PULocationID ASC NULLS LAST
  LIMIT 1
) busiest
JOIN taxi_zone_lookup z ON busiest.PULocationID = z.LocationID
