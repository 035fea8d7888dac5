, zones AS (
  SELECT PULocationID, min(pickup_borough) AS pickup_borough, min(pickup_zone) AS pickup_zone,
         min(pickup_service_zone) AS pickup_service_zone
  FROM silver GROUP BY PULocationID
), hours AS (
  SELECT range AS hour_start FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR)
), features AS (
  SELECT *, CASE WHEN isfinite(fare_amount) AND isfinite(trip_distance) AND trip_distance >= 0.25
                   AND fare_amount >= 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM silver
), observed AS (
  SELECT pickup_date AS service_date, hour(tpep_pickup_datetime) AS hour_of_day, PULocationID,
    count(*) AS trip_count, sum(total_amount) AS gross_fare_total, avg(total_amount) AS gross_fare_per_trip,
    median(trip_duration_seconds) AS median_trip_duration_seconds, count(fare_per_mile) AS fare_per_mile_trip_count,
    median(fare_per_mile) AS median_fare_per_mile
  FROM features GROUP BY ALL
)
, grid AS (
SELECT CAST(h.hour_start AS DATE) AS service_date, isodow(h.hour_start) AS iso_weekday,
  hour(h.hour_start) AS hour_of_day, z.PULocationID, z.pickup_borough, z.pickup_zone, z.pickup_service_zone,
  coalesce(o.trip_count, 0) AS trip_count, o.gross_fare_total, o.gross_fare_per_trip,
  o.median_trip_duration_seconds, coalesce(o.fare_per_mile_trip_count, 0) AS fare_per_mile_trip_count,
  o.median_fare_per_mile
FROM zones z CROSS JOIN hours h
LEFT JOIN observed o ON o.service_date = CAST(h.hour_start AS DATE) AND o.hour_of_day = hour(h.hour_start)
  AND o.PULocationID = z.PULocationID

), peers AS (
  SELECT *,
    count(*) OVER w AS baseline_periods,
    median(trip_count) OVER w AS baseline_trip_count, mad(trip_count) OVER w AS baseline_trip_count_mad,
    median(gross_fare_per_trip) OVER w AS baseline_gross_fare_per_trip,
    mad(gross_fare_per_trip) OVER w AS baseline_gross_fare_per_trip_mad,
    median(median_trip_duration_seconds) OVER w AS baseline_median_trip_duration_seconds,
    mad(median_trip_duration_seconds) OVER w AS baseline_median_trip_duration_seconds_mad,
    median(median_fare_per_mile) OVER w AS baseline_median_fare_per_mile,
    mad(median_fare_per_mile) OVER w AS baseline_median_fare_per_mile_mad
  FROM grid
  WINDOW w AS (PARTITION BY PULocationID, iso_weekday, hour_of_day ORDER BY service_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT count(*) AS cells,
  count_if(baseline_periods >= 3 AND (trip_count >= 75 OR baseline_trip_count >= 75)) AS volume_eligible_cells,
  count_if(baseline_periods >= 3 AND trip_count >= 75) AS per_trip_eligible_cells,
  count_if(baseline_periods >= 3 AND trip_count >= 75 AND fare_per_mile_trip_count >= 45) AS fare_per_mile_eligible_cells
FROM peers WHERE baseline_periods > 0
