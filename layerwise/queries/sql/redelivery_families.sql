WITH RECURSIVE files AS (
    SELECT _source_file, count(*) AS file_rows FROM bronze_records GROUP BY ALL
), links AS MATERIALIZED (
    SELECT unnest([_source_file, origin_file]) AS a, unnest([origin_file, _source_file]) AS b
    FROM ${file_origins} WHERE shared_share >= 0.25
), reach AS (
    SELECT _source_file AS start, _source_file AS reached FROM files
    UNION
    SELECT start, b FROM reach JOIN links ON a = reached
)
SELECT start AS _source_file, min(reached) AS family_file, count(*) AS family_size,
       sum(file_rows)::BIGINT AS family_rows
FROM reach JOIN files ON files._source_file = reached
GROUP BY start
