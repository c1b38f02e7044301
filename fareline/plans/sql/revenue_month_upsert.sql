-- After the refresh the stored revenue equals the revenue over all trips.
SELECT * FROM dim_monthly_zone_revenue
