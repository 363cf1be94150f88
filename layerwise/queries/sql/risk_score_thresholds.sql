SELECT coalesce(age_group, 'all') AS age_group, threshold,
       count(*) FILTER (risk_factor_count >= threshold AND target = 1) AS true_positives,
       count(*) FILTER (risk_factor_count >= threshold AND target = 0) AS false_positives,
       count(*) FILTER (risk_factor_count < threshold AND target = 1) AS false_negatives,
       count(*) FILTER (risk_factor_count < threshold AND target = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_negatives, 0) AS sensitivity,
       true_negatives / nullif(true_negatives + false_positives, 0) AS specificity
FROM ${valid_silver} AS r, unnest([1, 2, 3, 4]) AS thresholds(threshold)
GROUP BY threshold, ROLLUP (r.age_group)
