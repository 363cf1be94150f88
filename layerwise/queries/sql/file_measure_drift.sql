WITH delivered AS (
    SELECT _source_file, measure_name, value, count(*) AS own
    FROM (FROM typed_records WHERE ${is_valid}) UNPIVOT (value FOR measure_name IN (${measures}))
    GROUP BY ALL
), baseline AS (
    SELECT measure_name, value, count(*) AS base
    FROM ${valid_silver} UNPIVOT (value FOR measure_name IN (${measures}))
    GROUP BY ALL
), steps AS (
    SELECT *, coalesce(sum(own) OVER up_to, 0) / sum(own) OVER whole
              - coalesce(sum(base) OVER up_to, 0) / sum(base) OVER whole AS gap
    FROM (FROM delivered
          UNION ALL BY NAME
          FROM baseline, (SELECT DISTINCT _source_file FROM delivered))
    WINDOW whole AS (PARTITION BY _source_file, measure_name),
           up_to AS (PARTITION BY _source_file, measure_name ORDER BY value)
)
SELECT _source_file, measure_name, sum(own)::BIGINT AS row_count,
       sum(own * value) / sum(own) AS file_mean, sum(base * value) / sum(base) AS baseline_mean,
       max(abs(gap)) AS ks_distance
FROM steps
GROUP BY ALL
