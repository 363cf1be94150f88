WITH days AS (
    SELECT ${ingestion_day} AS ingestion_day, count(*) AS bronze_rows,
           count(*) FILTER (NOT is_kept) AS duplicate_rows,
           count(*) FILTER (is_kept AND reason = '') AS valid_rows,
           count(*) FILTER (is_kept AND reason <> '') AS rejected_rows
    FROM ${checked_bronze}
    GROUP BY ALL
)
SELECT *, sum(rejected_rows) OVER week / nullif(sum(valid_rows + rejected_rows) OVER week, 0)
              AS rejected_share_7d
FROM days
WINDOW week AS (ORDER BY ingestion_day RANGE INTERVAL 6 DAYS PRECEDING)
