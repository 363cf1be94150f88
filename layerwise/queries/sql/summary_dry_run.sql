WITH gold AS (SELECT DISTINCT ${columns} FROM ${typed_bronze} WHERE ${is_valid})
${long_summary}
