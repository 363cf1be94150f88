WITH bronze AS MATERIALIZED (
    SELECT _source_file, ${is_valid} AS is_valid, ${is_first} AS is_kept
    FROM (SELECT ${as_numbers} FROM ${rows_by_header})
)
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT _source_file) AS file_count
FROM bronze
UNION ALL
SELECT 'silver', count(*), count(DISTINCT _source_file) FROM bronze WHERE is_kept AND is_valid
UNION ALL
SELECT 'rejected', count(*), count(DISTINCT _source_file) FROM bronze WHERE is_kept AND NOT is_valid
UNION ALL
SELECT 'gold', count(*), NULL FROM bronze WHERE is_kept AND is_valid
