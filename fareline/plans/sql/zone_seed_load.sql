-- The zone lookup with a whole-number location id.
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zone_lookup
