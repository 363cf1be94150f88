-- The lines that are not blank, numbered within each file; the header is line 0.
(SELECT file_name, text, row_number() OVER (PARTITION BY file_name ORDER BY line_number) - 1 AS n
 FROM (SELECT file_name, line_number,
              regexp_replace(
                  if(line_number = min(line_number) OVER (PARTITION BY file_name),
                     regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                  '\r\z', '') AS text
       FROM landing_lines)
 WHERE NOT regexp_full_match(text, '[ \t]*'))
