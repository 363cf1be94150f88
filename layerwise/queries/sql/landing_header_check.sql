WITH files AS (
    SELECT file_name, coalesce(separator, ',') AS separator, coalesce(names, []) AS names
    FROM (SELECT DISTINCT file_name FROM landing_lines) LEFT JOIN ${headers} USING (file_name)
)
SELECT file_name, separator AS field_separator, len(names)::INTEGER AS column_count,
       coalesce(array_to_string(names, '|'), '') AS column_names,
       coalesce(array_to_string(
           [name FOR name IN ${column_names} IF NOT list_contains(names, name)], '|'), '')
           AS missing_columns,
       list_unique(names) < len(names) AS names_collide
FROM files
