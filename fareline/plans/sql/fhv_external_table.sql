-- The FHV trip table, every row as stored.
SELECT * FROM fhv_tripdata
