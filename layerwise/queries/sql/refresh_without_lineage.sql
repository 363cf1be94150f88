WITH silver AS (
    SELECT ${columns}, min(place) AS place
    FROM (SELECT *, row_number() OVER () AS place FROM gold_candidates)
    WHERE ${is_valid}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY place) AS patient_record_id, ${columns}, ${gold_features}
FROM silver
