, eligible AS (
  SELECT *,
    CASE WHEN trip_duration_seconds BETWEEN 60 AND 14400 THEN trip_duration_seconds END AS duration_value,
    CASE WHEN trip_distance > 0 AND trip_distance <= 200 AND total_amount >= 0
         THEN total_amount / trip_distance END AS fpm_value
  FROM silver
)
, cells AS (
SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number,
  hour(tpep_pickup_datetime) AS pickup_hour, PULocationID AS pickup_location_id,
  min(pickup_borough) AS pickup_borough, min(pickup_zone) AS pickup_zone, count(*) AS trip_count,
  sum(total_amount) AS gross_fare_total, avg(total_amount) AS gross_fare_per_trip,
  count(duration_value) AS duration_eligible_trips, median(duration_value) AS median_trip_duration_seconds,
  count(fpm_value) AS fare_per_mile_eligible_trips, median(fpm_value) AS median_fare_per_mile
FROM eligible GROUP BY pickup_date, hour(tpep_pickup_datetime), PULocationID

), peers AS (
  SELECT *, count(*) OVER w AS baseline_periods,
    median(trip_count) OVER w AS trip_count_baseline_median, mad(trip_count) OVER w AS trip_count_baseline_mad,
    median(gross_fare_per_trip) OVER w AS gross_fare_per_trip_baseline_median,
    mad(gross_fare_per_trip) OVER w AS gross_fare_per_trip_baseline_mad,
    median(median_trip_duration_seconds) OVER w AS duration_baseline_median,
    mad(median_trip_duration_seconds) OVER w AS duration_baseline_mad,
    median(median_fare_per_mile) OVER w AS fare_per_mile_baseline_median,
    mad(median_fare_per_mile) OVER w AS fare_per_mile_baseline_mad
  FROM cells
  WINDOW w AS (PARTITION BY pickup_location_id, weekday_number, pickup_hour ORDER BY pickup_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT count(*) AS observed_zone_hours, count_if(baseline_periods >= 3) AS cells_with_min_peers,
  count_if(trip_count >= 25 AND trip_count_baseline_median >= 25) AS volume_eligible_zone_hours,
  count_if(trip_count_baseline_mad = 0) AS zero_volume_mad_zone_hours
FROM peers WHERE baseline_periods > 0
