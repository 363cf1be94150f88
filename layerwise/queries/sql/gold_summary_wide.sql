SELECT ${wide_summary} FROM silver_records
