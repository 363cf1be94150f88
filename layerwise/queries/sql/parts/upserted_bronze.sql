(SELECT * FROM (FROM bronze_records UNION ALL BY NAME FROM bronze_resends) QUALIFY ${is_latest})
