[if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
 FOR field IN regexp_extract_all(
     text || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1)]
