WITH rules AS (
    SELECT unnest([
        'missing_' || name,
        if(name IN ('age', 'trestbps', 'chol', 'thalach', 'oldpeak'), 'out_of_range_', 'invalid_')
            || name]) AS rule_tag
    FROM unnest(${column_names}) AS names(name)
), broken AS (
    SELECT *, unnest(string_split(reason, ';')) AS rule_tag FROM ${checked_bronze}
)
SELECT rule_tag, count(reason) AS row_count, count(DISTINCT _source_file) AS file_count,
       count(*) FILTER (is_kept) AS record_count,
       count(*) FILTER (is_kept AND reason = rule_tag || ';') AS sole_cause_count
FROM rules LEFT JOIN broken USING (rule_tag)
GROUP BY rule_tag
