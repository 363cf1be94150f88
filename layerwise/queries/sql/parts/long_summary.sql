-- The summary report of the relation `gold`.
SELECT metric, value FROM (
    SELECT count(*)::DOUBLE AS number_of_records,
           13::DOUBLE AS number_of_features,
           count_if(target = 0)::DOUBLE AS target_0_count,
           count_if(target = 1)::DOUBLE AS target_1_count,
           round_even(avg(target) * 100 * 100, 0) / 100 AS target_1_percentage,
           round_even(avg(age) * 100, 0) / 100 AS average_age,
           round_even(avg(chol) * 100, 0) / 100 AS average_cholesterol,
           round_even(avg(trestbps) * 100, 0) / 100 AS average_resting_blood_pressure
    FROM gold
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
