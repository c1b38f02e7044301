-- Yellow rows of the monthly zone revenue.
SELECT * FROM dim_monthly_zone_revenue WHERE service_type = 'Yellow'
