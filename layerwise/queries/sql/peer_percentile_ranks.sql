SELECT _source_file, _source_row_number, age_group, sex, count(*) OVER peers AS peer_count,
       cume_dist() OVER (peers ORDER BY trestbps) AS trestbps_rank,
       cume_dist() OVER (peers ORDER BY chol) AS chol_rank,
       cume_dist() OVER (peers ORDER BY thalach) AS thalach_rank
FROM ${valid_silver}
WINDOW peers AS (PARTITION BY age_group, sex)
