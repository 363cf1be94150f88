"""Type inference for string columns, based on all of their values.

A column is `integer` if every value is a plain integer, `double` if every value is numeric or
missing, and otherwise `string`. Each value gets a type rank, and the highest rank determines the
column's type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from layerwise.functions.numbers import is_integer, is_real
from layerwise.functions.sql import array_literal, isolate_codegen, literal, quoted

# Strings that are treated as missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

INTEGER, MISSING, REAL, TEXT = range(4)
_TYPE_BY_RANK = ("integer", "double", "double", "string")
_INFERRED_SQL_TYPES = {"integer": "BIGINT", "double": "DOUBLE", "string": "STRING"}


def cell_type_rank(col: str) -> str:
    """Return SQL that ranks a value as `INTEGER`, `MISSING`, `REAL` (other numbers) or `TEXT`."""
    return f"""CASE
        WHEN {is_integer(col)} THEN {INTEGER}
        WHEN {_is_missing_marker(col)} THEN {MISSING}
        WHEN {is_real(col)} THEN {REAL}
        ELSE {TEXT}
    END"""


def inferred_type(rank: str) -> str:
    """Return a SQL aggregate that derives a column's type name from its `cell_type_rank` values."""
    return f"{array_literal(_TYPE_BY_RANK)}[coalesce(max({rank}), {MISSING})]"


def apply_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to types inferred in one extra pass. `MISSING_MARKERS` become null."""
    if not columns:
        return df
    quoted_cols = list(map(quoted, columns))
    ranks_df = df.selectExpr(
        *(f"{isolate_codegen(cell_type_rank(col))} AS {col}" for col in quoted_cols)
    )
    types = ranks_df.selectExpr(*map(inferred_type, quoted_cols)).first()
    sql_types = {
        name: _INFERRED_SQL_TYPES[dtype]
        for name, dtype in zip(columns, types, strict=True)
    }

    def build_cast(name: str) -> str:
        col = quoted(name)
        return f"CAST(IF({_is_missing_marker(col)}, NULL, {col}) AS {sql_types[name]}) AS {col}"

    return df.selectExpr(
        *(build_cast(n) if n in sql_types else quoted(n) for n in df.columns)
    )


def _is_missing_marker(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({', '.join(map(literal, MISSING_MARKERS))}))"
