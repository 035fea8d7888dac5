WITH u AS (
  SELECT DISTINCT *, regexp_replace(lower(regexp_replace(review_status, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g')
    AS status
  FROM review_updates
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY updated_at DESC, update_id DESC) AS r
  FROM u WHERE status IS NOT NULL
), info AS (
  SELECT alert_id, min(metric_name) AS metric_name, min(service_date) AS service_date,
    min(hour_of_day) AS hour_of_day, min(zone_id) AS zone_id, count(DISTINCT update_id) AS update_count
  FROM u GROUP BY alert_id
)
SELECT i.*, w.status AS review_status, w.reviewer, w.disposition, w.updated_at
FROM info i LEFT JOIN (SELECT * FROM ranked WHERE r = 1) w USING (alert_id)
