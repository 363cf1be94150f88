row_number() OVER (PARTITION BY ${columns} ORDER BY _source_file, _source_row_number) = 1
