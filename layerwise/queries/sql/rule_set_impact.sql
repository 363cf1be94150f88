WITH totals AS (
    SELECT count(*) FILTER (${is_valid}) AS valid, count(*) FILTER (NOT ${is_valid}) AS invalid
    FROM (SELECT DISTINCT ${columns} FROM ${typed_rows})
), failing AS (
    SELECT DISTINCT rule_set, ${columns}, ${is_valid} AS is_valid FROM ${broken_table_rules}
), counts AS (
    SELECT rule_set, count(*) FILTER (is_valid) AS newly_rejected,
           count(*) FILTER (NOT is_valid) AS fails_both
    FROM (SELECT DISTINCT rule_set FROM quality_rules) LEFT JOIN failing USING (rule_set)
    GROUP BY rule_set
)
SELECT rule_set, valid - newly_rejected AS passes_both, fails_both, newly_rejected,
       invalid - fails_both AS newly_admitted
FROM counts, totals
