-- Dropoff zone name with the largest single tip among green trips from zone 7.
SELECT dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_tripdata g
JOIN taxi_zone_lookup pz ON g.PULocationID = pz.LocationID
JOIN taxi_zone_lookup dz ON g.DOLocationID = dz.LocationID
WHERE g.PULocationID = 7
GROUP BY dz.Zone
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC
LIMIT 1
