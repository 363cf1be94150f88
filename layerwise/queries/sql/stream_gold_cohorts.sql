SELECT age_group, blood_pressure_category, count(*) AS number_of_records,
       count(*) FILTER (target = 1) AS target_1_count, avg(age) AS average_age,
       avg(chol) AS average_cholesterol, avg(risk_factor_count) AS average_risk_factor_count
FROM (SELECT DISTINCT ${columns}, ${gold_features} FROM typed_records WHERE ${is_valid})
GROUP BY ALL
