WITH gold AS (FROM silver_records)
${long_summary}
