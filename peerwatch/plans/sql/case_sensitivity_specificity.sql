WITH c AS (SELECT * FROM scoring_cases WHERE expected_alert IS NOT NULL),
numeric AS (
  SELECT expected_alert,
    coalesce(ok AND mad > 0 AND median <> 0
      AND abs(0.6744897501960817 * (observed - median) / mad) >= 3.5
      AND abs((observed - median) / abs(median)) >= relative_threshold, false) AS actual
  FROM (SELECT *, (observed IS NOT NULL AND NOT (CAST(observed AS VARCHAR) = 'nan') AND median IS NOT NULL AND NOT (CAST(median AS VARCHAR) = 'nan')
             AND mad IS NOT NULL AND NOT (CAST(mad AS VARCHAR) = 'nan') AND relative_threshold IS NOT NULL
             AND NOT (CAST(relative_threshold AS VARCHAR) = 'nan')) AS ok FROM c WHERE case_kind = 'numeric')
),
dist AS (
  SELECT expected_alert,
    coalesce(observed_shares IS NOT NULL AND baseline_shares IS NOT NULL
      AND len(observed_shares) = list_count(observed_shares) AND len(baseline_shares) = list_count(baseline_shares)
      AND 0.5 * list_sum(list_transform(list_zip(observed_shares, baseline_shares), lambda x: abs(x[1] - x[2]))) >= 0.20,
      false) AS actual
  FROM c WHERE case_kind = 'distribution'
    AND NOT coalesce(observed_shares IS NOT NULL AND baseline_shares IS NOT NULL
                     AND len(observed_shares) <> len(baseline_shares), false)
),
both_kinds AS (SELECT * FROM numeric UNION ALL SELECT * FROM dist)
SELECT count(*) AS cases, count_if(expected_alert AND actual) AS true_positives,
  count_if(NOT expected_alert AND NOT actual) AS true_negatives,
  count_if(NOT expected_alert AND actual) AS false_positives,
  count_if(expected_alert AND NOT actual) AS false_negatives,
  CASE WHEN count_if(expected_alert) > 0 THEN count_if(expected_alert AND actual) / count_if(expected_alert) END
    AS sensitivity,
  CASE WHEN count_if(NOT expected_alert) > 0 THEN count_if(NOT expected_alert AND NOT actual) / count_if(NOT expected_alert) END
    AS specificity
FROM both_kinds
