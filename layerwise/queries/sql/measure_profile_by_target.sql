SELECT measure_name, target, count(*) AS record_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_dev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS lower_quartile, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.75) AS upper_quartile, max(value) AS max_value
FROM ${valid_silver} UNPIVOT (value FOR measure_name IN (${measures}))
GROUP BY ALL
