WITH lines AS (
    SELECT file_name, len(fields) - len(names) AS surplus,
           len([i FOR i IN range(1, len(names) + 1)
                IF list_contains(${column_names}, names[i]) AND names[i] <> 'oldpeak'
                   AND regexp_full_match(fields[i], '${number_pattern}')
                   AND abs(TRY_CAST(fields[i] AS DOUBLE) % 1) BETWEEN 1e-300 AND 1]) AS fractions
    FROM ${data_lines}
), files AS (
    SELECT file_name, all_lines - coalesce(filled_lines, 0) AS blank_lines
    FROM (SELECT file_name, count(*) AS all_lines FROM landing_lines GROUP BY ALL)
    LEFT JOIN (SELECT file_name, count(*) AS filled_lines FROM ${numbered_lines} GROUP BY ALL)
        USING (file_name)
)
SELECT file_name, blank_lines,
       count(surplus) AS data_lines,
       count(*) FILTER (surplus < 0) AS short_lines,
       count(*) FILTER (surplus > 0) AS long_lines,
       coalesce(sum(fractions) FILTER (surplus <= 0), 0)::BIGINT AS fraction_cells,
       CASE WHEN data_lines = 0 THEN 'empty'
            WHEN long_lines > 0 THEN 'long_lines'
            WHEN fraction_cells > 0 THEN 'fractions'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN lines USING (file_name)
GROUP BY file_name, blank_lines
