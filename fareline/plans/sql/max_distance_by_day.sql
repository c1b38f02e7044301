-- Longest green trip distance per listed pickup day that has pickups.
SELECT CAST(CAST(lpep_pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_day,
       max(trip_distance) AS trip_distance
FROM green_tripdata
WHERE CAST(lpep_pickup_datetime AS DATE) IN
      (DATE '2019-01-10', DATE '2019-01-15', DATE '2019-01-18', DATE '2019-01-28')
GROUP BY 1
