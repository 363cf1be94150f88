SELECT coalesce(age_group, 'all') AS age_group, coalesce(sex::VARCHAR, 'all') AS sex,
       coalesce(blood_pressure_category, 'all') AS blood_pressure_category,
       coalesce(cholesterol_category, 'all') AS cholesterol_category,
       count(*) AS record_count, count(*) FILTER (target = 1) AS positive_count,
       avg(target) AS positive_share, avg(risk_factor_count) AS average_risk_factor_count
FROM ${valid_silver} AS r
GROUP BY CUBE (r.age_group, r.sex, r.blood_pressure_category, r.cholesterol_category)
HAVING count(*) > 0
