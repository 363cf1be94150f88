SELECT coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(*) AS distinct_records,
       count(*) FILTER (copies > 1) AS repeated_records,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS copies FROM ${typed_rows} GROUP BY ${columns})
