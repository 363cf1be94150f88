SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_text))::INTEGER
           AS text_rank,
       raw_text, count(*) AS cell_count, count(DISTINCT _source_file) AS file_count
FROM bronze_records UNPIVOT (raw_text FOR column_name IN (${columns}))
WHERE NOT if(column_name = 'oldpeak',
             regexp_full_match(raw_text, '${real_pattern}'),
             regexp_full_match(raw_text, '${number_pattern}')
                 AND TRY_CAST(raw_text AS DOUBLE) % 1 = 0
                 AND TRY_CAST(raw_text AS BIGINT) IS NOT NULL)
GROUP BY column_name, raw_text
QUALIFY text_rank <= 10
