SELECT count(*) AS row_count, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
  min(tpep_dropoff_datetime) AS min_dropoff, max(tpep_dropoff_datetime) AS max_dropoff,
  count_if(tpep_pickup_datetime >= TIMESTAMP '2025-03-01' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01')
    AS rows_in_period,
  count_if(tpep_pickup_datetime < TIMESTAMP '2025-03-01') AS rows_before_period,
  count_if(tpep_pickup_datetime >= TIMESTAMP '2025-04-01') AS rows_after_period,
  count_if(tpep_pickup_datetime IS NULL) AS rows_without_pickup
FROM trip_records
