SELECT PULocationID, min(pickup_borough) AS pickup_borough, min(pickup_zone) AS pickup_zone,
  min(pickup_service_zone) AS pickup_service_zone
FROM silver GROUP BY PULocationID
