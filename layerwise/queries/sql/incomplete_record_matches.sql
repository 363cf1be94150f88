WITH known AS (
    SELECT DISTINCT CAST([${columns}] AS DOUBLE[]) AS cells
    FROM (FROM typed_records UNION ALL BY NAME FROM silver_records)
    WHERE ${is_valid}
), patterns AS (
    SELECT cells[gap] AS filler, cells[:gap - 1] || [NULL] || cells[gap + 1:] AS pattern
    FROM known, range(1, 15) AS gaps(gap)
), incomplete AS (
    SELECT _source_file, _source_row_number, CAST([${columns}] AS DOUBLE[]) AS pattern,
           regexp_extract(${reason}, 'missing_(\w+)', 1) AS missing_column
    FROM ${typed_rows}
    WHERE list_count(pattern) = 13
)
SELECT _source_file, _source_row_number, missing_column, count(filler) AS match_count,
       if(count(filler) = 1, min(filler), NULL) AS suggested_value
FROM incomplete LEFT JOIN patterns ON incomplete.pattern IS NOT DISTINCT FROM patterns.pattern
GROUP BY ALL
