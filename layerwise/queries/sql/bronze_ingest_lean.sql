SELECT * FROM ${rows_by_position}
