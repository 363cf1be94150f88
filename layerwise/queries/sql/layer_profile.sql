WITH filled AS (
    SELECT 'bronze_records' AS layer, count(*) AS row_count, count(COLUMNS(*)) FROM bronze_records
    UNION ALL BY NAME
    SELECT 'typed_records' AS layer, count(*) AS row_count, count(COLUMNS(*)) FROM typed_records
    UNION ALL BY NAME
    SELECT 'silver_records' AS layer, count(*) AS row_count, count(COLUMNS(*)) FROM silver_records
    UNION ALL BY NAME
    SELECT 'gold_candidates' AS layer, count(*) AS row_count, count(COLUMNS(*)) FROM gold_candidates
), counts AS (
    FROM filled UNPIVOT (cells FOR name IN (COLUMNS(* EXCLUDE (layer, row_count))))
)
SELECT layer, ordinal_position::INTEGER AS column_position, column_name,
       CASE WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'INTEGER' THEN 'int'
            ELSE lower(split_part(data_type, ' ', 1)) END AS data_type,
       row_count, (count(*) OVER (PARTITION BY layer))::INTEGER AS column_count,
       row_count - cells AS null_count
FROM counts JOIN information_schema.columns ON table_name = layer AND column_name = name
