SELECT row_number() OVER (ORDER BY _source_file, _source_row_number) AS patient_record_id,
       ${columns}, ${gold_features}
FROM silver_records
