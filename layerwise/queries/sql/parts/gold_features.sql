CASE WHEN age BETWEEN 0 AND 39 THEN 'under_40'
     WHEN age BETWEEN 40 AND 49 THEN '40_49'
     WHEN age BETWEEN 50 AND 59 THEN '50_59'
     WHEN age BETWEEN 60 AND 69 THEN '60_69'
     WHEN age BETWEEN 70 AND 120 THEN '70_plus' END AS age_group,
CASE WHEN trestbps BETWEEN 0 AND 119 THEN 'normal'
     WHEN trestbps BETWEEN 120 AND 129 THEN 'elevated'
     WHEN trestbps BETWEEN 130 AND 139 THEN 'hypertension_stage_1'
     WHEN trestbps BETWEEN 140 AND 179 THEN 'hypertension_stage_2'
     WHEN trestbps BETWEEN 180 AND 300 THEN 'hypertensive_crisis' END AS blood_pressure_category,
CASE WHEN chol BETWEEN 0 AND 199 THEN 'desirable'
     WHEN chol BETWEEN 200 AND 239 THEN 'borderline_high'
     WHEN chol BETWEEN 240 AND 1000 THEN 'high' END AS cholesterol_category,
if(thalach < 100, 1, 0) AS low_max_heart_rate,
if(trestbps >= 140, 1, 0) + if(chol >= 240, 1, 0) + if(fbs = 1, 1, 0) + if(exang = 1, 1, 0)
    AS risk_factor_count
