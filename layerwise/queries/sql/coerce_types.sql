SELECT _source_file, _source_row_number, ${columns} FROM ${typed_bronze}
