, eligible AS (
  SELECT *,
    CASE WHEN trip_duration_seconds BETWEEN 60 AND 14400 THEN trip_duration_seconds END AS duration_value,
    CASE WHEN trip_distance > 0 AND trip_distance <= 200 AND total_amount >= 0
         THEN total_amount / trip_distance END AS fpm_value
  FROM silver
)
SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number,
  hour(tpep_pickup_datetime) AS pickup_hour, PULocationID AS pickup_location_id,
  min(pickup_borough) AS pickup_borough, min(pickup_zone) AS pickup_zone, count(*) AS trip_count,
  sum(total_amount) AS gross_fare_total, avg(total_amount) AS gross_fare_per_trip,
  count(duration_value) AS duration_eligible_trips, median(duration_value) AS median_trip_duration_seconds,
  count(fpm_value) AS fare_per_mile_eligible_trips, median(fpm_value) AS median_fare_per_mile
FROM eligible GROUP BY pickup_date, hour(tpep_pickup_datetime), PULocationID
