WITH cells AS (
    SELECT target, unnest(${column_names}) AS name, unnest(CAST([${columns}] AS DOUBLE[])) AS value
    FROM ${valid_silver}
), banded AS (
    SELECT band_id, target
    FROM band_edges JOIN cells ON name = column_name
    WHERE (lower_edge IS NULL OR isnan(lower_edge) OR value > lower_edge)
      AND (upper_edge IS NULL OR isnan(upper_edge) OR value <= upper_edge)
)
SELECT band_id, scheme, band_name, count(target) AS record_count,
       count(*) FILTER (target = 1) AS positive_count, avg(target) AS positive_share
FROM band_edges LEFT JOIN banded USING (band_id)
GROUP BY ALL
