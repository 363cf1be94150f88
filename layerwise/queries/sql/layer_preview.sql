SELECT (row_number() OVER (ORDER BY _source_file, _source_row_number))::INTEGER AS preview_rank, *
FROM bronze_records
QUALIFY preview_rank <= 5
