WITH ids AS (
  SELECT 'PULocationID' AS key_column, PULocationID AS id FROM trip_records WHERE PULocationID IS NOT NULL
  UNION ALL SELECT 'DOLocationID', DOLocationID FROM trip_records WHERE DOLocationID IS NOT NULL
), tagged AS (
  SELECT i.key_column, i.id, z.LocationID IS NOT NULL AS matched
  FROM ids i LEFT JOIN (SELECT DISTINCT LocationID FROM taxi_zones) z ON i.id = z.LocationID
), keys AS (SELECT 'PULocationID' AS key_column UNION ALL SELECT 'DOLocationID')
SELECT k.key_column, coalesce(count(t.id), 0) AS non_null_rows, coalesce(count_if(t.matched), 0) AS matched_rows,
  CASE WHEN count(t.id) > 0 THEN count_if(t.matched) / count(t.id) END AS coverage,
  count(DISTINCT CASE WHEN NOT t.matched THEN t.id END) AS unmatched_id_count
FROM keys k LEFT JOIN tagged t USING (key_column)
GROUP BY k.key_column
