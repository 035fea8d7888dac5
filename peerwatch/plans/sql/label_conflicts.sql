WITH l AS (
  SELECT lower(trim(metric_name)) AS metric_name, service_date, hour_of_day, zone_id,
         lower(trim(label)) AS label, labeled_by
  FROM labeled_incidents WHERE hour_of_day IS NOT NULL
)
SELECT metric_name, service_date, hour_of_day, zone_id, count(*) AS label_rows,
  count_if(label = 'incident') AS incident_votes, count_if(label = 'no_incident') AS no_incident_votes,
  count(DISTINCT labeled_by) AS analysts,
  count_if(label = 'incident') > 0 AND count_if(label = 'no_incident') > 0 AS conflicting
FROM l GROUP BY ALL HAVING count(*) >= 2
