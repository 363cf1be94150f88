row_number() OVER (PARTITION BY _source_file, _source_row_number
                   ORDER BY _ingestion_timestamp_utc DESC, resend_id DESC NULLS LAST) = 1
