(SELECT * REPLACE (if(isnan(oldpeak), NULL, oldpeak) AS oldpeak) FROM typed_records)
