WITH cells AS (
    SELECT file_name, i, names[i] AS column_name, fields[i] AS cell,
           coalesce(cell, '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
               AS is_missing
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM ${data_lines} WHERE NOT is_refused)
)
SELECT file_name, i::INTEGER AS column_position, column_name,
       CASE WHEN bool_and(NOT is_missing AND regexp_full_match(cell, '[ \t]*[+-]?[0-9]+[ \t]*')
                          AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'integer'
            WHEN bool_and(is_missing OR regexp_full_match(cell, '${real_pattern}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_missing) AS missing_cells
FROM cells
GROUP BY ALL
