count(*) AS number_of_records,
round(avg(age)::DECIMAL(30, 12), 2)::DOUBLE AS average_age,
round(avg(chol)::DECIMAL(30, 12), 2)::DOUBLE AS average_cholesterol,
round(avg(trestbps)::DECIMAL(30, 12), 2)::DOUBLE AS average_resting_blood_pressure,
round((avg(target) * 100)::DECIMAL(30, 12), 2)::DOUBLE AS target_1_percentage
