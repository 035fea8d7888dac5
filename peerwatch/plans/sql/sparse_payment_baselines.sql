, dist AS (
  SELECT pickup_date, CAST(dayofweek(pickup_date) AS INTEGER) AS weekday_number, hour(tpep_pickup_datetime) AS pickup_hour,
    PULocationID AS pickup_location_id, payment_type, count(*) AS n
  FROM silver GROUP BY ALL
), cells AS (
  SELECT pickup_date, weekday_number, pickup_hour, pickup_location_id, sum(n) AS trip_count
  FROM dist GROUP BY ALL
), types AS (SELECT DISTINCT payment_type FROM dist),
filled AS (
  SELECT c.*, t.payment_type, coalesce(d.n, 0) / c.trip_count AS share
  FROM cells c CROSS JOIN types t
  LEFT JOIN dist d ON d.pickup_date = c.pickup_date AND d.pickup_hour = c.pickup_hour
    AND d.pickup_location_id = c.pickup_location_id AND d.payment_type = t.payment_type
), peers AS (
  SELECT *, avg(share) OVER w AS baseline_share, CAST(count(*) OVER w AS INTEGER) AS baseline_periods
  FROM filled
  WINDOW w AS (PARTITION BY pickup_location_id, weekday_number, pickup_hour, payment_type ORDER BY pickup_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT pickup_date, weekday_number, pickup_hour, pickup_location_id, trip_count, payment_type, baseline_share,
  baseline_periods
FROM peers WHERE baseline_periods > 0
