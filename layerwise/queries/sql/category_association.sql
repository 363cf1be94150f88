WITH cells AS (
    FROM (SELECT target, COLUMNS(* EXCLUDE (target))::VARCHAR FROM ${valid_silver})
    UNPIVOT (level FOR feature_name IN (
        sex, cp, fbs, restecg, exang, slope, ca, thal, age_group, blood_pressure_category,
        cholesterol_category, low_max_heart_rate, risk_factor_count))
), levels AS (
    SELECT feature_name, level, count(*) AS level_rows FROM cells GROUP BY ALL
), targets AS (
    SELECT target, count(*) AS target_rows, sum(count(*)) OVER () AS n
    FROM ${valid_silver} GROUP BY target
), crossed AS (
    SELECT *, level_rows * target_rows / n AS expected
    FROM (FROM levels, targets)
    LEFT JOIN (SELECT feature_name, level, target, count(*) AS observed FROM cells GROUP BY ALL)
        USING (feature_name, level, target)
)
SELECT feature_name, count(DISTINCT level)::INTEGER AS level_count,
       sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM crossed
GROUP BY feature_name, n
