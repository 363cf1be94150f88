SELECT DISTINCT ${columns}, ${gold_features} FROM typed_records WHERE ${is_valid}
