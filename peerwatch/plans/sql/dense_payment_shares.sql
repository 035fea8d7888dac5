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

), types AS (
  SELECT DISTINCT payment_type FROM silver
), counts AS (
  SELECT pickup_date AS service_date, hour(tpep_pickup_datetime) AS hour_of_day, PULocationID, payment_type,
    count(*) AS payment_count
  FROM silver GROUP BY ALL
), cell_types AS (
  SELECT g.service_date, g.iso_weekday, g.hour_of_day, g.PULocationID, g.pickup_borough, g.pickup_zone,
    g.trip_count, t.payment_type, coalesce(c.payment_count, 0) AS payment_count,
    CASE WHEN g.trip_count > 0 THEN coalesce(c.payment_count, 0) / g.trip_count ELSE 0.0 END AS payment_share
  FROM grid g CROSS JOIN types t
  LEFT JOIN counts c ON c.service_date = g.service_date AND c.hour_of_day = g.hour_of_day
    AND c.PULocationID = g.PULocationID AND c.payment_type = t.payment_type
), peers AS (
  SELECT *, CAST(count(*) OVER w AS INTEGER) AS baseline_periods,
    median(payment_share) OVER w AS baseline_raw_median_share, median(trip_count) OVER w AS baseline_trip_count
  FROM cell_types
  WINDOW w AS (PARTITION BY PULocationID, iso_weekday, hour_of_day, payment_type ORDER BY service_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), shares AS (
  SELECT *, CASE WHEN sum(baseline_raw_median_share) OVER c > 0
                 THEN baseline_raw_median_share / sum(baseline_raw_median_share) OVER c ELSE 0.0 END
            AS baseline_payment_share
  FROM peers WHERE baseline_periods > 0
  WINDOW c AS (PARTITION BY service_date, hour_of_day, PULocationID)
)
SELECT service_date, iso_weekday, hour_of_day, PULocationID, pickup_borough, pickup_zone, trip_count,
  payment_type, payment_count, payment_share, baseline_periods, baseline_raw_median_share, baseline_trip_count,
  baseline_payment_share
FROM shares
