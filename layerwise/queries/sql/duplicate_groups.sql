SELECT min(_source_file) AS kept_file,
       first(_source_row_number ORDER BY _source_file, _source_row_number) AS kept_row_number,
       ${columns},
       count(*) - 1 AS removed_rows, count(DISTINCT _source_file) AS file_count,
       min(_ingestion_timestamp_utc) AS first_ingested,
       max(_ingestion_timestamp_utc) AS last_ingested
FROM ${typed_rows}
GROUP BY ALL
HAVING count(*) > 1
