-- The build returns the stored monthly zone revenue.
SELECT * FROM dim_monthly_zone_revenue
