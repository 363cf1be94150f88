(SELECT file_name, separator,
        [replace(lower(regexp_replace(title, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')), ' ', '_')
         FOR title IN ${fields}] AS names
 FROM (SELECT *, if(len(string_split(text, ';')) > len(string_split(text, ',')), ';', ',')
                     AS separator
       FROM ${numbered_lines} WHERE n = 0))
