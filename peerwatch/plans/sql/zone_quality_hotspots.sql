, per_rule AS (
  SELECT PULocationID, rule, position, count(*) AS n
  FROM (
    SELECT PULocationID, 'required_field_missing' AS rule, 1 AS position FROM evaluated WHERE required_field_missing
    UNION ALL SELECT PULocationID, 'pickup_outside_month', 2 FROM evaluated WHERE pickup_outside_month
    UNION ALL SELECT PULocationID, 'dropoff_before_pickup', 3 FROM evaluated WHERE dropoff_before_pickup
    UNION ALL SELECT PULocationID, 'unknown_pickup_zone', 4 FROM evaluated WHERE unknown_pickup_zone
    UNION ALL SELECT PULocationID, 'unknown_dropoff_zone', 5 FROM evaluated WHERE unknown_dropoff_zone
    UNION ALL SELECT PULocationID, 'invalid_trip_distance', 6 FROM evaluated WHERE invalid_trip_distance
    UNION ALL SELECT PULocationID, 'invalid_passenger_count', 7 FROM evaluated WHERE invalid_passenger_count
    UNION ALL SELECT PULocationID, 'nonfinite_monetary_value', 8 FROM evaluated WHERE nonfinite_monetary_value
    UNION ALL SELECT PULocationID, 'exact_duplicate', 9 FROM evaluated WHERE exact_duplicate
  ) GROUP BY ALL
), top AS (
  SELECT PULocationID, rule FROM (
    SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, position) AS r FROM per_rule
  ) WHERE r = 1
), zones AS (
  SELECT PULocationID, count(*) AS raw_rows, count_if(should_quarantine) AS quarantined_rows
  FROM evaluated GROUP BY PULocationID
)
SELECT z.PULocationID, raw_rows, quarantined_rows, quarantined_rows / raw_rows AS quarantine_rate, t.rule AS top_reason
FROM zones z LEFT JOIN top t ON z.PULocationID IS NOT DISTINCT FROM t.PULocationID
