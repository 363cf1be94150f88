WITH delivered AS (
    SELECT * EXCLUDE (is_kept, reason) FROM ${checked_bronze} WHERE is_kept AND reason = ''
)
SELECT * EXCLUDE (_silver_processed_timestamp_utc), false AS is_new FROM silver_records
UNION ALL BY NAME
SELECT *, true AS is_new FROM delivered ANTI JOIN silver_records USING (${columns})
