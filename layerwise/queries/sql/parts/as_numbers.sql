* EXCLUDE (${columns}),
CASE WHEN regexp_full_match(${each_integer}, '${number_pattern}')
      AND TRY_CAST(${each_integer} AS DOUBLE) % 1 = 0
     THEN TRY_CAST(${each_integer} AS BIGINT) END AS "\1",
CASE WHEN regexp_full_match(oldpeak, '${real_pattern}')
     THEN TRY_CAST(oldpeak AS DOUBLE) END AS oldpeak
