SELECT DISTINCT ${columns} FROM typed_records WHERE ${is_valid}
