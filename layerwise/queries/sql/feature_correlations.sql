WITH cells AS (
    SELECT _source_file, _source_row_number, unnest(range(14)) AS place,
           unnest(${column_names}) AS name, unnest(CAST([${columns}] AS DOUBLE[])) AS value
    FROM ${valid_silver}
), ranked AS MATERIALIZED (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM cells
    WINDOW rising AS (PARTITION BY name ORDER BY value)
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           corr(a.value, b.value) AS linear, corr(a.mean_rank, b.mean_rank) AS by_rank
    FROM ranked AS a JOIN ranked AS b USING (_source_file, _source_row_number)
    WHERE a.place < b.place
    GROUP BY ALL
)
SELECT column_a, column_b,
       if(isnan(linear), NULL, if(abs(linear) < 1e-9, 0, linear)) AS pearson,
       if(isnan(by_rank), NULL, if(abs(by_rank) < 1e-9, 0, by_rank)) AS spearman
FROM pairs
