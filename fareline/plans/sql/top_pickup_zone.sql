-- Busiest FHV pickup zone among trips whose pickup id is in the lookup.
SELECT f.PULocationID, z.Zone, count(*) AS count
FROM fhv_tripdata f
JOIN taxi_zone_lookup z ON f.PULocationID = z.LocationID
GROUP BY f.PULocationID, z.Zone
ORDER BY count DESC, f.PULocationID ASC
LIMIT 1
