WITH readings AS (
    SELECT 'audited' AS found_by, ${as_numbers} FROM ${rows_by_header}
    UNION ALL BY NAME
    SELECT 'lean' AS found_by, * FROM ${rows_by_position}
)
SELECT ${columns}, found_by, min(_source_file) AS first_file, count(*) AS line_count
FROM readings
WHERE ${is_valid}
GROUP BY ${columns}, found_by
QUALIFY count(*) OVER (PARTITION BY ${columns}) = 1
