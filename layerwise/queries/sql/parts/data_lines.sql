(SELECT *, list_unique(names) < len(names)
           OR bool_or(len(fields) > len(names)) OVER (PARTITION BY file_name) AS is_refused
 FROM (SELECT file_name, n, names, ${fields} AS fields
       FROM ${numbered_lines} JOIN ${headers} USING (file_name) WHERE n > 0))
