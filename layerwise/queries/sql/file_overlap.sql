SELECT * FROM ${file_origins} WHERE origin_file <> _source_file
