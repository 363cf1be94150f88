(SELECT ${as_numbers} FROM bronze_records)
