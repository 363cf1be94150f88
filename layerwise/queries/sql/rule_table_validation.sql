SELECT rule_set, _source_file, _source_row_number, count(*)::INTEGER AS failed_rules,
       string_agg(['missing_', 'invalid_', 'out_of_range_'][kind] || column_name || ';', ''
                  ORDER BY kind, rule_id) AS _rejection_reason
FROM (SELECT *, list_position(['required', 'domain', 'range'], rule_kind) AS kind
      FROM ${broken_table_rules})
GROUP BY ALL
