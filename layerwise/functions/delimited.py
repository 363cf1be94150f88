"""SQL expressions for parsing delimited text, with the delimiter determined per row.

A quoted field extends to its closing quote and may contain delimiters. Quotes inside it are
escaped by doubling.
"""

from layerwise.functions.sql import literal, count_occurrences

_BLANK_LINE_PATTERN = literal(r"\A[ \t]*+\r?\z")
_BYTE_ORDER_MARK = literal("\N{ZERO WIDTH NO-BREAK SPACE}")
_QUOTED_PART = literal(r'(?:"(?:[^"]++|"")*+")?+')
_QUOTED_FIELD_START = literal(r'(?:"(?:[^"]++|"")*+"|(?!"))')
_UNCLOSED_QUOTED_FIELD = literal(r'"(?:[^"]++|"")*+\z')
_OUTER_WHITE_SPACE = literal(r"(?U)\A[\s\x1c-\x1f]++|[\s\x1c-\x1f]++\z")


def is_blank(line: str) -> str:
    """Check whether a line has only spaces and tabs. The comparison lets most lines skip the regex."""
    return f"({line} < '!' AND {line} RLIKE {_BLANK_LINE_PATTERN})"


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    """Remove a leading byte-order mark (BOM)."""
    return f"IF(startswith({line}, {_BYTE_ORDER_MARK}), substring({line}, 2), {line})"


def detect_separator(header: str) -> str:
    """Infer the delimiter: semicolon if the header has more semicolons than commas, else comma."""
    return f"IF({count_occurrences(header, ';')} > {count_occurrences(header, ',')}, ';', ',')"


def _extract_raw_fields(line: str, separator: str) -> str:
    field_pattern = (
        f"concat('(', {_QUOTED_PART}, '[^', {separator}, ']*+)', {separator})"
    )
    return f"regexp_extract_all(concat({line}, {separator}), {field_pattern}, 1)"


def has_unclosed_quote(line: str, separator: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    complete_fields = (
        f"'^(?:', {_QUOTED_FIELD_START}, '[^', {separator}, ']*+', {separator}, ')*+'"
    )
    return f"""(contains({line}, '"') AND {line} RLIKE concat({complete_fields}, {_UNCLOSED_QUOTED_FIELD}))"""


def count_fields(line: str, separator_char: str) -> str:
    """Count the fields in a line delimited by a literal character."""
    return f"""IF(contains({line}, '"'),
        size({_extract_raw_fields(line, literal(separator_char))}), {count_occurrences(line, separator_char)} + 1)"""


def split_fields(line: str, separator: str) -> str:
    """Split a line into an array of unquoted fields."""
    unquoted = """IF(raw LIKE '"%"', replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""IF(contains({line}, '"'),
        transform({_extract_raw_fields(line, separator)}, raw -> {unquoted}), split({line}, {separator}))"""


def parse_column_names(header: str, separator: str) -> str:
    """Parse a header into trimmed, lowercase column names with spaces replaced by underscores."""
    trimmed = f"regexp_replace(title, {_OUTER_WHITE_SPACE}, '')"
    name = f"replace(lower({trimmed}), ' ', '_')"
    return f"transform({split_fields(header, separator)}, title -> {name})"
