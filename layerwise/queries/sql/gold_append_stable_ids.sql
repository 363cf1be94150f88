WITH stored AS (
    SELECT * FROM silver_records WHERE ${is_valid}
), delivered AS (
    SELECT * FROM typed_records WHERE ${is_valid} QUALIFY ${is_first}
)
SELECT row_number() OVER (ORDER BY is_new, _source_file, _source_row_number) AS patient_record_id,
       ${columns}, ${gold_features}, is_new
FROM (SELECT *, false AS is_new FROM stored
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM delivered ANTI JOIN stored USING (${columns}))
