-- Trip keys produced by both green and yellow staging.
SELECT g.tripid, g.vendorid, g.pickup_datetime, g.total_amount AS green_total_amount,
       y.total_amount AS yellow_total_amount
FROM stg_green_tripdata g
JOIN stg_yellow_tripdata y ON g.tripid = y.tripid
