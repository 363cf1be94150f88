SELECT count(*) AS bronze_rows,
       count(*) FILTER (NOT is_kept) AS duplicate_rows,
       count(*) FILTER (is_kept AND reason = '') AS valid_rows,
       count(*) FILTER (is_kept AND reason <> '') AS rejected_rows
FROM ${checked_bronze}
