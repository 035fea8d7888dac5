SELECT record_id, PULocationID, pickup_date AS service_date, isodow(pickup_date) AS iso_weekday,
  hour(tpep_pickup_datetime) AS hour_of_day, total_amount, fare_amount, trip_duration_seconds, payment_type,
  CASE WHEN isfinite(fare_amount) AND isfinite(trip_distance) AND trip_distance >= 0.25 AND fare_amount >= 0
       THEN fare_amount / trip_distance END AS fare_per_mile
FROM silver
