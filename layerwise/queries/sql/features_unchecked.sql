SELECT _source_file, _source_row_number, ${gold_features} FROM typed_records
