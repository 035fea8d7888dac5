, counts AS (
  SELECT
    count_if(required_field_missing) AS c1, count_if(pickup_outside_month) AS c2,
    count_if(dropoff_before_pickup) AS c3, count_if(unknown_pickup_zone) AS c4,
    count_if(unknown_dropoff_zone) AS c5, count_if(invalid_trip_distance) AS c6,
    count_if(invalid_passenger_count) AS c7, count_if(nonfinite_monetary_value) AS c8,
    count_if(exact_duplicate) AS c9, count_if(passenger_count_missing) AS c10,
    count_if(zero_duration) AS c11, count_if(duration_over_24h) AS c12,
    count_if(zero_trip_distance) AS c13, count_if(trip_distance_over_200) AS c14,
    count_if(negative_fare_amount) AS c15, count_if(negative_total_amount) AS c16
  FROM evaluated
)
SELECT rule, CASE WHEN position <= 9 THEN 'reject' ELSE 'warning' END AS severity, position, rows
FROM (
  SELECT 'required_field_missing' AS rule, 1 AS position, c1 AS rows FROM counts
  UNION ALL SELECT 'pickup_outside_month', 2, c2 FROM counts
  UNION ALL SELECT 'dropoff_before_pickup', 3, c3 FROM counts
  UNION ALL SELECT 'unknown_pickup_zone', 4, c4 FROM counts
  UNION ALL SELECT 'unknown_dropoff_zone', 5, c5 FROM counts
  UNION ALL SELECT 'invalid_trip_distance', 6, c6 FROM counts
  UNION ALL SELECT 'invalid_passenger_count', 7, c7 FROM counts
  UNION ALL SELECT 'nonfinite_monetary_value', 8, c8 FROM counts
  UNION ALL SELECT 'exact_duplicate', 9, c9 FROM counts
  UNION ALL SELECT 'passenger_count_missing', 10, c10 FROM counts
  UNION ALL SELECT 'zero_duration', 11, c11 FROM counts
  UNION ALL SELECT 'duration_over_24h', 12, c12 FROM counts
  UNION ALL SELECT 'zero_trip_distance', 13, c13 FROM counts
  UNION ALL SELECT 'trip_distance_over_200', 14, c14 FROM counts
  UNION ALL SELECT 'negative_fare_amount', 15, c15 FROM counts
  UNION ALL SELECT 'negative_total_amount', 16, c16 FROM counts
)
