WITH checked AS MATERIALIZED ${checked_bronze},
top_tags AS (
    SELECT _source_file, tag AS top_tag
    FROM (SELECT _source_file, unnest(string_split(reason, ';')) AS tag FROM checked WHERE is_kept)
    WHERE tag <> ''
    GROUP BY _source_file, tag
    QUALIFY row_number() OVER (PARTITION BY _source_file ORDER BY count(*) DESC, tag) = 1
)
SELECT _source_file, count(*) AS bronze_rows,
       sum(len(regexp_extract_all(reason, 'missing_')))::BIGINT AS missing_cells,
       count(*) FILTER (NOT is_kept) AS duplicate_rows,
       count(*) FILTER (is_kept AND reason = '') AS valid_rows,
       count(*) FILTER (is_kept AND reason <> '') AS rejected_rows,
       rejected_rows / nullif(valid_rows + rejected_rows, 0) AS rejected_share,
       top_tag
FROM checked LEFT JOIN top_tags USING (_source_file)
GROUP BY _source_file, top_tag
