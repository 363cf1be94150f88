(SELECT i[1] AS age, i[2] AS sex, i[3] AS cp, i[4] AS trestbps, i[5] AS chol, i[6] AS fbs,
        i[7] AS restecg, i[8] AS thalach, i[9] AS exang,
        if(regexp_full_match(fields[10], '${real_pattern}|NaN'),
           TRY_CAST(fields[10] AS DOUBLE), NULL) AS oldpeak,
        i[11] AS slope, i[12] AS ca, i[13] AS thal, i[14] AS target,
        file_name AS _source_file, n AS _source_row_number
 FROM (SELECT *, [if(regexp_full_match(cell, '[+-]?[0-9]+'), TRY_CAST(cell AS INTEGER), NULL)
                  FOR cell IN fields] AS i
       FROM (SELECT file_name, n, ${fields} AS fields
             FROM (SELECT *, ',' AS separator FROM ${numbered_lines} WHERE n > 0))))
