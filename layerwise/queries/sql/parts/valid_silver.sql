(SELECT *, ${gold_features} FROM silver_records WHERE ${is_valid})
