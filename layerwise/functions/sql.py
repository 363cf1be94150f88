"""Helpers for quoting Spark SQL identifiers, escaping literals and combining expressions."""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float) -> str:
    """Format a SQL literal. Floats become doubles; `${...}` is escaped to prevent substitution."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{value:.17g}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    return str(value)


def array_literal(values: Iterable[str | int | float]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that evaluate to true."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character in `text`."""
    return (
        f"(octet_length({text}) - octet_length(replace({text}, {literal(character)})))"
    )


def percent_decode(text: str) -> str:
    """Decode a percent-encoded URI component. Unlike form decoding, this preserves `+`."""
    return f"url_decode(replace({text}, '+', '%2B'))"


def stack_rows(rows: Iterable[Iterable[str]], *column_names: str) -> str:
    """Build a `stack` expression that expands each input row into `rows` with `column_names`."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({column_list(column_names)})"


def isolate_codegen(expression: str) -> str:
    """Force Spark to compile an expression into its own Java method without changing its value.

    Whole-stage code generation puts a projection into one method, and the JVM does not JIT-compile
    methods above 8,000 bytes, so a dozen long expressions run five times slower. Repeating the
    expression triggers subexpression elimination, which evaluates it once in a separate method.
    """
    return f"greatest({expression}, {expression})"
