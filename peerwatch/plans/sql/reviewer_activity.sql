WITH u AS (
  SELECT DISTINCT update_id, alert_id, reviewer, updated_at,
    regexp_replace(lower(regexp_replace(review_status, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS status
  FROM review_updates WHERE reviewer IS NOT NULL
)
SELECT reviewer, count(DISTINCT update_id) AS actions, count(DISTINCT alert_id) AS alerts,
  count(DISTINCT CASE WHEN status = 'confirmed' THEN update_id END) AS confirmed,
  count(DISTINCT CASE WHEN status = 'dismissed' THEN update_id END) AS dismissed,
  count(DISTINCT CASE WHEN status = 'escalated' THEN update_id END) AS escalated,
  min(updated_at) AS first_action_at, max(updated_at) AS last_action_at
FROM u GROUP BY reviewer
