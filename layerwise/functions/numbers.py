"""SQL expressions for parsing numeric strings and rounding values for reports.

Spark's casts accept unwanted formats (`1d`, `0x1p3`, `NaN`), reject valid ones (`63.0` as an
integer) and throw an exception for every malformed value. Strings are therefore validated with a
regex before casting.
"""

from layerwise.functions.sql import literal

FRACTION_MESSAGE = "Not a whole number in integer column"

_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_DECIMAL = rf"{_MANTISSA}(?:{_EXPONENT})?"
# Some files format all integers like `150.0`. These fit in 64 bits and need no decimal arithmetic.
_SIMPLE_WHOLE_NUMBER = r"[0-9]{1,18}+(?:\.0*+)?"


def _matches_signed_number(
    text: str, number_pattern: str, padding: str = r"[ \t]*+"
) -> str:
    pattern = rf"\A{padding}[+-]?(?:{number_pattern}){padding}\z"
    return f"{text} RLIKE {literal(pattern)}"


def _is_short_digit_string(text: str) -> str:
    """Check for one to nine plain digits, the common case. Single-digit codes skip the regex."""
    digits_pattern = literal(r"\A[0-9]{1,9}\z")
    return f"(octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9' OR {text} RLIKE {digits_pattern})"


def _is_whole_number(text: str) -> str:
    """Check whether a decimal string has a zero fractional part after applying its exponent."""
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    exponent = f"DOUBLE(regexp_extract(concat({text}, 'e0'), '[eE]([+-]?[0-9]+)', 1))"
    last_nonzero_pos = f"length(rtrim('0', replace({mantissa}, '.')))"
    decimal_point_pos = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"({last_nonzero_pos} <= greatest({decimal_point_pos}, 0))"


def is_fraction(text: str) -> str:
    """Check whether `text` is a fractional number, such as `63.5`, without loss of precision."""
    return f"(NOT {_is_short_digit_string(text)} AND {_matches_signed_number(text, _DECIMAL)} AND NOT {_is_whole_number(text)})"


def is_integer(text: str) -> str:
    """Check whether `text` is an optional sign and digits that fit in 64 bits, ignoring padding."""
    fits_bigint = f"TRY_CAST({text} AS BIGINT) IS NOT NULL"
    return f"({_is_short_digit_string(text)} OR {_matches_signed_number(text, '[0-9]++')} AND {fits_bigint})"


def is_real(text: str) -> str:
    """Check whether `text` is a decimal number or infinity, ignoring padding."""
    return f"({_matches_signed_number(text, f'{_DECIMAL}|(?i:inf|infinity)')})"


def lenient_real(text: str) -> str:
    """Parse `text` as a double, or null if invalid. The result is never NaN or negative zero."""
    return f"CASE WHEN {is_real(text)} THEN CAST({text} AS DOUBLE) + 0D END"


def lenient_integer(text: str, fail_as: str | None = None) -> str:
    """Parse a whole number in any notation (`+63`, `63.0`, `6.3E1`) as a bigint, otherwise null.

    If `fail_as` is set, a fractional value in the 64-bit range raises an error naming that column.
    """
    # Special-case zero because `0e99` overflows a decimal.
    normalised = f"IF(CAST({text} AS DOUBLE) = 0, '0', {text})"
    integer_part = f"substring_index({text}, '.', 1)"
    when_clauses = [
        f"WHEN {_is_short_digit_string(text)} THEN CAST({text} AS BIGINT)",
        f"WHEN {_matches_signed_number(text, _SIMPLE_WHOLE_NUMBER)} THEN CAST({integer_part} AS BIGINT)",
        f"WHEN {text} IS NULL OR NOT {_matches_signed_number(text, _DECIMAL)} THEN NULL",
        f"WHEN {_is_whole_number(text)} THEN TRY_CAST(TRY_CAST({normalised} AS DECIMAL(19, 0)) AS BIGINT)",
    ]
    if fail_as:
        message = f"concat({literal(f'{FRACTION_MESSAGE} {fail_as}: ')}, trim({text}))"
        fits_bigint = f"abs(CAST({text} AS DOUBLE)) <= {2.0**63}D"
        when_clauses.append(f"WHEN {fits_bigint} THEN raise_error({message})")
    return f"CASE {' '.join(when_clauses)} END"


def parse_strict_integer(text: str, sql_type: str = "INT") -> str:
    """Parse an optional sign and digits as `sql_type`. Overflow, `63.0` and ` 63` yield null."""
    is_parseable = f"{_is_short_digit_string(text)} OR {_matches_signed_number(text, '[0-9]++', padding='')}"
    return f"CASE WHEN {is_parseable} THEN TRY_CAST({text} AS {sql_type}) END"


def parse_strict_real(text: str) -> str:
    """Parse like `lenient_real`, but read the exact string `NaN` as NaN, like a typed CSV reader."""
    return (
        f"CASE WHEN {is_real(text)} OR {text} = 'NaN' THEN CAST({text} AS DOUBLE) END"
    )


def round_hundredths_half_even(value: str) -> str:
    """Round to two decimals by scaling, then rounding half to even, so 54.125 becomes 54.12."""
    return f"rint(({value}) * 100) / 100"
