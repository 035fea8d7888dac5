SELECT count(*) AS row_count, count(DISTINCT LocationID) AS unique_location_ids,
  count_if(LocationID IS NULL OR Borough IS NULL OR Zone IS NULL OR service_zone IS NULL) AS incomplete_rows,
  CAST(265 AS BIGINT) AS expected_rows,
  (count(*) = 265 AND count(DISTINCT LocationID) = 265
    AND count_if(LocationID IS NULL OR Borough IS NULL OR Zone IS NULL OR service_zone IS NULL) = 0) AS passed
FROM taxi_zones
