-- Each row of typed_records with each rule of quality_rules that it breaks.
(SELECT * FROM (
     SELECT *, CAST([${columns}] AS DOUBLE[])[list_position(${column_names}, column_name)] AS value
     FROM ${typed_rows}, quality_rules
     WHERE list_contains(${column_names}, column_name))
 WHERE CASE rule_kind
     WHEN 'required' THEN value IS NULL
     WHEN 'domain' THEN value IS NOT NULL AND list_contains(allowed_values, value) IS NOT TRUE
     WHEN 'range' THEN value < min_value AND NOT isnan(min_value) OR value > max_value
 END)
