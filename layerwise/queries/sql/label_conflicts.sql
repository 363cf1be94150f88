SELECT ${features},
       count(*) FILTER (target = 0) AS target_0_rows, count(*) FILTER (target = 1) AS target_1_rows,
       count(DISTINCT _source_file) AS file_count
FROM ${typed_bronze}
WHERE ${is_valid}
GROUP BY ALL
HAVING count(DISTINCT target) = 2
