SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number, hour(tpep_pickup_datetime) AS pickup_hour,
  PULocationID AS pickup_location_id, payment_type, count(*) AS payment_trip_count,
  sum(count(*)) OVER (PARTITION BY pickup_date, hour(tpep_pickup_datetime), PULocationID) AS zone_hour_trip_count,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_date, hour(tpep_pickup_datetime), PULocationID) AS payment_share
FROM silver GROUP BY pickup_date, hour(tpep_pickup_datetime), PULocationID, payment_type
