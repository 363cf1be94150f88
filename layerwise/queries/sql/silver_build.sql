SELECT ${columns}, visit_note, _source_file, _ingestion_timestamp_utc, _source_row_number
FROM ${checked_bronze}
WHERE is_kept AND reason = ''
