WITH fates AS (
    SELECT CASE WHEN NOT (${is_first}) THEN 1
                WHEN contains(${reason}, 'missing_') THEN 2
                WHEN contains(${reason}, 'out_of_range_') THEN 3
                WHEN contains(${reason}, 'invalid_') THEN 4
                ELSE 5 END AS dropped_at
    FROM ${typed_rows}
)
SELECT step_number, step,
       (SELECT count(*) FROM fates WHERE dropped_at = step_number) AS dropped_rows,
       (SELECT count(*) FROM fates WHERE dropped_at > step_number) AS rows_left
FROM (VALUES (1, 'duplicate'), (2, 'incomplete'), (3, 'out_of_range'), (4, 'wrong_code'))
     AS steps(step_number, step)
