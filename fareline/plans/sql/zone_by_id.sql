-- The lookup row of zone 148.
SELECT LocationID, Borough, Zone, service_zone FROM taxi_zone_lookup WHERE LocationID = 148
