, eligible AS (
  SELECT *,
    CASE WHEN trip_duration_seconds BETWEEN 60 AND 14400 THEN trip_duration_seconds END AS duration_value,
    CASE WHEN trip_distance > 0 AND trip_distance <= 200 AND total_amount >= 0
         THEN total_amount / trip_distance END AS fpm_value
  FROM silver
), cells AS (
  SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number,
    hour(tpep_pickup_datetime) AS pickup_hour, PULocationID AS pickup_location_id,
    min(pickup_borough) AS pickup_borough, min(pickup_zone) AS pickup_zone, count(*) AS trip_count,
    avg(total_amount) AS gross_fare_per_trip, count(duration_value) AS duration_eligible_trips,
    median(duration_value) AS median_trip_duration_seconds, count(fpm_value) AS fare_per_mile_eligible_trips,
    median(fpm_value) AS median_fare_per_mile
  FROM eligible GROUP BY pickup_date, hour(tpep_pickup_datetime), PULocationID
), peers AS (
  SELECT *, count(*) OVER w AS baseline_periods,
    median(trip_count) OVER w AS b_volume, mad(trip_count) OVER w AS m_volume,
    median(gross_fare_per_trip) OVER w AS b_fare, mad(gross_fare_per_trip) OVER w AS m_fare,
    median(median_trip_duration_seconds) OVER w AS b_duration, mad(median_trip_duration_seconds) OVER w AS m_duration,
    median(median_fare_per_mile) OVER w AS b_fpm, mad(median_fare_per_mile) OVER w AS m_fpm
  FROM cells
  WINDOW w AS (PARTITION BY pickup_location_id, weekday_number, pickup_hour ORDER BY pickup_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), considered AS (
  SELECT * FROM peers WHERE baseline_periods >= {min_periods} AND b_volume >= {min_baseline_trips}
), arms AS (
  SELECT *, 'trip_volume' AS metric_name, CAST(trip_count AS DOUBLE) AS observed_value, b_volume AS baseline_median,
    m_volume AS baseline_mad, {volume_rel} AS rel_gate, trip_count >= {min_trips} AS eligible FROM considered
  UNION ALL SELECT *, 'gross_fare_per_trip', gross_fare_per_trip, b_fare, m_fare, {fare_rel},
    trip_count >= {min_trips} FROM considered
  UNION ALL SELECT *, 'median_trip_duration', median_trip_duration_seconds, b_duration, m_duration, {duration_rel},
    duration_eligible_trips >= {min_trips} FROM considered
  UNION ALL SELECT *, 'fare_per_mile', median_fare_per_mile, b_fpm, m_fpm, {fpm_rel},
    fare_per_mile_eligible_trips >= {min_fpm_trips} FROM considered
), numeric AS (
  SELECT pickup_date, pickup_hour, weekday_number, pickup_location_id, pickup_borough, pickup_zone, trip_count,
    CAST(baseline_periods AS INTEGER) AS baseline_periods, metric_name, observed_value, baseline_median, baseline_mad,
    0.6744897501960817 * (observed_value - baseline_median) / baseline_mad AS robust_z,
    (observed_value - baseline_median) / abs(baseline_median) AS relative_change
  FROM arms
  WHERE eligible AND baseline_mad > 0 AND baseline_median <> 0
    AND abs(0.6744897501960817 * (observed_value - baseline_median) / baseline_mad) >= {z}
    AND abs((observed_value - baseline_median) / abs(baseline_median)) >= rel_gate
), dist AS (
  SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number, hour(tpep_pickup_datetime) AS pickup_hour,
    PULocationID AS pickup_location_id, payment_type, count(*) AS n
  FROM silver GROUP BY ALL
), pay_cells AS (
  SELECT pickup_date, weekday_number, pickup_hour, pickup_location_id, sum(n) AS trip_count FROM dist GROUP BY ALL
), types AS (SELECT DISTINCT payment_type FROM dist),
filled AS (
  SELECT c.*, t.payment_type, coalesce(d.n, 0) / c.trip_count AS share
  FROM pay_cells c CROSS JOIN types t
  LEFT JOIN dist d ON d.pickup_date = c.pickup_date AND d.pickup_hour = c.pickup_hour
    AND d.pickup_location_id = c.pickup_location_id AND d.payment_type = t.payment_type
), pay_peers AS (
  SELECT *, avg(share) OVER w AS baseline_share, count(*) OVER w AS baseline_periods
  FROM filled
  WINDOW w AS (PARTITION BY pickup_location_id, weekday_number, pickup_hour, payment_type ORDER BY pickup_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), tv AS (
  SELECT pickup_date, pickup_hour, pickup_location_id, min(weekday_number) AS weekday_number,
    min(trip_count) AS trip_count, min(baseline_periods) AS baseline_periods,
    0.5 * sum(abs(share - baseline_share)) AS tv
  FROM pay_peers WHERE baseline_periods > 0 GROUP BY pickup_date, pickup_hour, pickup_location_id
), payment AS (
  SELECT t.pickup_date, t.pickup_hour, t.weekday_number, t.pickup_location_id, c.pickup_borough, c.pickup_zone,
    t.trip_count, CAST(t.baseline_periods AS INTEGER) AS baseline_periods,
    'payment_method_distribution' AS metric_name, t.tv AS observed_value, 0.0 AS baseline_median,
    CAST(NULL AS DOUBLE) AS baseline_mad, CAST(NULL AS DOUBLE) AS robust_z, t.tv AS relative_change
  FROM tv t JOIN cells c USING (pickup_date, pickup_hour, pickup_location_id)
  WHERE t.trip_count >= {min_payment_trips} AND t.baseline_periods >= {min_periods} AND t.tv >= {tv} - {eps}
), alerts AS (
  SELECT * FROM numeric UNION ALL SELECT * FROM payment
)
SELECT row_number() OVER (ORDER BY floor(abs(coalesce(robust_z, relative_change)) * 1e9 + 0.5) DESC, pickup_date, pickup_hour,
         pickup_location_id, metric_name) AS queue_rank,
  'P3-' || strftime(pickup_date, '%Y%m%d') || '-' || lpad(CAST(pickup_hour AS VARCHAR), 2, '0') || '-'
    || CAST(pickup_location_id AS VARCHAR) || '-' || metric_name AS alert_id,
  *,
  CASE WHEN relative_change >= 0 THEN 'above_peer_baseline' ELSE 'below_peer_baseline' END AS direction,
  'unreviewed' AS review_status,
  CASE WHEN metric_name = 'payment_method_distribution' THEN 'payment_method_distribution'
       ELSE 'zone_hour_peer_baselines' END AS evidence_table
FROM alerts
