WITH latest AS (
    SELECT ${as_numbers},
           count(DISTINCT resend_id) OVER (PARTITION BY _source_file, _source_row_number)
               AS version_count
    FROM bronze_resends
    QUALIFY ${is_latest}
)
SELECT resend_id, ${columns}, _source_file, _ingestion_timestamp_utc, _source_row_number,
       ${reason} AS _rejection_reason, version_count
FROM latest
