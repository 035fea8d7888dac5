WITH t AS (SELECT * FROM trip_records), n AS (SELECT count(*) AS rows FROM t)
SELECT position, column_name, null_count, CASE WHEN n.rows > 0 THEN null_count / n.rows END AS null_rate
FROM (
  SELECT 1 AS position, 'VendorID' AS column_name, count_if(VendorID IS NULL) AS null_count FROM t
  UNION ALL SELECT 2, 'tpep_pickup_datetime', count_if(tpep_pickup_datetime IS NULL) FROM t
  UNION ALL SELECT 3, 'tpep_dropoff_datetime', count_if(tpep_dropoff_datetime IS NULL) FROM t
  UNION ALL SELECT 4, 'passenger_count', count_if(passenger_count IS NULL) FROM t
  UNION ALL SELECT 5, 'trip_distance', count_if(trip_distance IS NULL) FROM t
  UNION ALL SELECT 6, 'RatecodeID', count_if(RatecodeID IS NULL) FROM t
  UNION ALL SELECT 7, 'store_and_fwd_flag', count_if(store_and_fwd_flag IS NULL) FROM t
  UNION ALL SELECT 8, 'PULocationID', count_if(PULocationID IS NULL) FROM t
  UNION ALL SELECT 9, 'DOLocationID', count_if(DOLocationID IS NULL) FROM t
  UNION ALL SELECT 10, 'payment_type', count_if(payment_type IS NULL) FROM t
  UNION ALL SELECT 11, 'fare_amount', count_if(fare_amount IS NULL) FROM t
  UNION ALL SELECT 12, 'extra', count_if(extra IS NULL) FROM t
  UNION ALL SELECT 13, 'mta_tax', count_if(mta_tax IS NULL) FROM t
  UNION ALL SELECT 14, 'tip_amount', count_if(tip_amount IS NULL) FROM t
  UNION ALL SELECT 15, 'tolls_amount', count_if(tolls_amount IS NULL) FROM t
  UNION ALL SELECT 16, 'improvement_surcharge', count_if(improvement_surcharge IS NULL) FROM t
  UNION ALL SELECT 17, 'total_amount', count_if(total_amount IS NULL) FROM t
  UNION ALL SELECT 18, 'congestion_surcharge', count_if(congestion_surcharge IS NULL) FROM t
  UNION ALL SELECT 19, 'Airport_fee', count_if(Airport_fee IS NULL) FROM t
  UNION ALL SELECT 20, 'cbd_congestion_fee', count_if(cbd_congestion_fee IS NULL) FROM t
) p, n
