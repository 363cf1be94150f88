(SELECT nullif(fields[list_position(names, 'age')], '') AS age,
        nullif(fields[list_position(names, 'sex')], '') AS sex,
        nullif(fields[list_position(names, 'cp')], '') AS cp,
        nullif(fields[list_position(names, 'trestbps')], '') AS trestbps,
        nullif(fields[list_position(names, 'chol')], '') AS chol,
        nullif(fields[list_position(names, 'fbs')], '') AS fbs,
        nullif(fields[list_position(names, 'restecg')], '') AS restecg,
        nullif(fields[list_position(names, 'thalach')], '') AS thalach,
        nullif(fields[list_position(names, 'exang')], '') AS exang,
        nullif(fields[list_position(names, 'oldpeak')], '') AS oldpeak,
        nullif(fields[list_position(names, 'slope')], '') AS slope,
        nullif(fields[list_position(names, 'ca')], '') AS ca,
        nullif(fields[list_position(names, 'thal')], '') AS thal,
        nullif(fields[list_position(names, 'target')], '') AS target,
        nullif(fields[list_position(names, 'visit_note')], '') AS visit_note,
        file_name AS _source_file, n AS _source_row_number
 FROM ${data_lines} WHERE NOT is_refused)
