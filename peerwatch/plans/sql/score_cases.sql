WITH c AS (
  SELECT *, (observed IS NOT NULL AND NOT (CAST(observed AS VARCHAR) = 'nan') AND median IS NOT NULL AND NOT (CAST(median AS VARCHAR) = 'nan')
             AND mad IS NOT NULL AND NOT (CAST(mad AS VARCHAR) = 'nan') AND relative_threshold IS NOT NULL
             AND NOT (CAST(relative_threshold AS VARCHAR) = 'nan')) AS ok
  FROM scoring_cases WHERE case_kind = 'numeric'
), s AS (
  SELECT case_id, relative_threshold,
    CASE WHEN ok AND mad > 0 THEN 0.6744897501960817 * (observed - median) / mad END AS robust_z,
    CASE WHEN ok AND median <> 0 THEN (observed - median) / abs(median) END AS relative_change
  FROM c
)
SELECT case_id, robust_z, relative_change,
  coalesce(robust_z IS NOT NULL AND relative_change IS NOT NULL AND abs(robust_z) >= 3.5
           AND abs(relative_change) >= relative_threshold, false) AS is_alert
FROM s
