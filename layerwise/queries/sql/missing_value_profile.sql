WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) FROM (SELECT ${columns} FROM ${typed_bronze})
)
SELECT coalesce(name, 'total') AS column_name, sum(missing)::BIGINT AS missing_count
FROM counts UNPIVOT (missing FOR name IN (COLUMNS(*)))
GROUP BY ROLLUP (name)
