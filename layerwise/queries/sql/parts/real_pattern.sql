${number_pattern}|[ \t]*[+-]?(?i:inf|infinity)[ \t]*
