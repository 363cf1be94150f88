SELECT * FROM ${rows_by_header}
