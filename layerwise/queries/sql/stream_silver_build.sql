SELECT DISTINCT ${columns} FROM ${typed_bronze} WHERE ${is_valid}
