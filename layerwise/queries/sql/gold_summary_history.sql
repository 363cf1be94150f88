WITH records AS (
    SELECT ${columns}, min(${ingestion_day}) AS first_day
    FROM typed_records WHERE ${is_valid} GROUP BY ALL
)
SELECT ingestion_day, count(*) FILTER (first_day = ingestion_day) AS new_records,
       count(first_day) AS number_of_records, avg(age) AS average_age,
       avg(chol) AS average_cholesterol, avg(trestbps) AS average_resting_blood_pressure,
       avg(100 * target) AS target_1_percentage
FROM (SELECT DISTINCT ${ingestion_day} AS ingestion_day FROM typed_records)
LEFT JOIN records ON first_day <= ingestion_day
GROUP BY ingestion_day
