WITH traced AS (
    SELECT *, first(_source_file) OVER record AS kept_file,
           first(_source_row_number) OVER record AS kept_row_number
    FROM ${checked_bronze}
    WINDOW record AS (PARTITION BY ${columns} ORDER BY _source_file, _source_row_number)
)
SELECT _source_file, _source_row_number,
       CASE WHEN NOT is_kept THEN 'duplicate' WHEN reason = '' THEN 'valid' ELSE 'rejected' END
           AS outcome,
       kept_file, kept_row_number,
       if(reason = '', dense_rank() OVER (PARTITION BY reason ORDER BY kept_file, kept_row_number),
          NULL) AS patient_record_id
FROM traced
