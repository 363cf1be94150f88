WITH old_silver AS (
    SELECT ${columns}, _source_file AS old_file, _source_row_number AS old_row_number
    FROM ${typed_bronze} WHERE ${is_valid} QUALIFY ${is_first}
), new_silver AS (
    SELECT ${columns}, _source_file AS new_file, _source_row_number AS new_row_number
    FROM (SELECT ${as_numbers} FROM ${upserted_bronze}) WHERE ${is_valid} QUALIFY ${is_first}
)
SELECT ${columns},
       CASE WHEN old_file IS NULL THEN 'insert' WHEN new_file IS NULL THEN 'delete' ELSE 'move' END
           AS change_type,
       old_file, old_row_number, new_file, new_row_number
FROM old_silver FULL JOIN new_silver USING (${columns})
WHERE old_file IS DISTINCT FROM new_file OR old_row_number IS DISTINCT FROM new_row_number
