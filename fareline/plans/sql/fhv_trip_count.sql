-- Rows of the FHV trip table.
SELECT count(*) AS trips FROM fhv_tripdata
