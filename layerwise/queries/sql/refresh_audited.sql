WITH silver AS (
    SELECT * FROM (SELECT ${as_numbers} FROM ${rows_by_header})
    WHERE ${is_valid}
    QUALIFY ${is_first}
)
SELECT row_number() OVER (ORDER BY _source_file, _source_row_number) AS patient_record_id,
       ${columns}, ${gold_features}
FROM silver
