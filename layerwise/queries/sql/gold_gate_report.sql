WITH candidates AS (
    SELECT * EXCLUDE (low_max_heart_rate, risk_factor_count)
             REPLACE (if(isnan(oldpeak), NULL, oldpeak) AS oldpeak)
    FROM (SELECT *, ${gold_features} FROM gold_candidates)
), checks AS (
    SELECT 'not_null' AS check_name, column_name, violations
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM candidates)
         UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'unique_id', 'patient_record_id', count(*) - count(DISTINCT [patient_record_id])
    FROM candidates
    UNION ALL
    SELECT 'label_domain', 'target', count(*) FILTER (target IS NULL OR target NOT IN (0, 1))
    FROM candidates
)
SELECT *, violations = 0 AS passed FROM checks
