SELECT count(*) AS row_count, min(pickup_date) AS min_date, max(pickup_date) AS max_date,
  count(DISTINCT PULocationID) AS pickup_zone_count,
  coalesce(count(*) > 0 AND min(pickup_date) >= DATE '2025-03-01' AND max(pickup_date) < DATE '2025-04-01', false)
    AS passed
FROM silver
