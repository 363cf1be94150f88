WITH checked AS MATERIALIZED ${checked_bronze},
resent AS (
    SELECT *, ${reason} AS new_reason
    FROM (SELECT ${as_numbers} FROM bronze_resends QUALIFY ${is_latest})
), replayed AS (
    SELECT stored._source_file, stored._source_row_number, stored.reason AS old_reason,
           resent.* EXCLUDE (_source_file, _source_row_number)
    FROM checked AS stored
    LEFT JOIN resent ON resent._source_file = stored._source_file
                    AND resent._source_row_number = stored._source_row_number
                    AND resent._ingestion_timestamp_utc >= stored._ingestion_timestamp_utc
    WHERE stored.is_kept AND stored.reason <> ''
), known AS (
    SELECT DISTINCT ${columns}, true AS is_known FROM checked
)
SELECT _source_file, _source_row_number, old_reason, resend_id, new_reason,
       CASE WHEN resend_id IS NULL THEN 'not_resent'
            WHEN new_reason <> '' THEN 'still_rejected'
            WHEN is_known OR NOT (${is_first}) THEN 'duplicate'
            ELSE 'recovered' END AS outcome
FROM replayed LEFT JOIN known USING (${columns})
