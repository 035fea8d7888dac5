, groups AS (
  SELECT min(source_row_number) AS first_row_number, count(*) AS copies, list(source_row_number) AS numbers
  FROM numbered
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
      RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
      tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
      cbd_congestion_fee
  HAVING count(*) > 1
)
SELECT first_row_number, copies, list_sort(list_filter(numbers, lambda x: x <> first_row_number)) AS later_row_numbers
FROM groups
