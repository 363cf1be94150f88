SELECT ${wide_summary}
FROM (SELECT DISTINCT ${columns} FROM ${rows_by_position} WHERE ${is_valid})
