WITH windowed AS (
    SELECT ${reason} AS reason, epoch(${ingestion_day} - lag::INTEGER) AS start
    FROM ${typed_rows}, range(7) AS lags(lag)
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 7 * 86400) AS window_end,
       count(*) AS row_count,
       count(*) FILTER (reason = '') AS valid_rows,
       count(*) FILTER (contains(reason, 'missing_')) AS missing_rows,
       count(*) FILTER (contains(reason, 'invalid_')) AS invalid_code_rows,
       count(*) FILTER (contains(reason, 'out_of_range_')) AS out_of_range_rows
FROM windowed
GROUP BY start
