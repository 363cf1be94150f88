"""Column name normalisation, required-column checks and missing-value handling."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from layerwise.errors import SchemaError
from layerwise.functions.sql import quoted


def normalise_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise SchemaError(
            f"Several columns normalise to the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a single `SchemaError` listing every missing column."""
    present = set(df.columns)
    if missing := [name for name in names if name not in present]:
        raise SchemaError(f"Required columns are absent: {', '.join(missing)}")
    return df


def select_or_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns, substituting a null string column for any that are missing from `df`."""
    present = set(df.columns)
    return df.selectExpr(
        *(
            quoted(name) if name in present else f"STRING(NULL) AS {quoted(name)}"
            for name in names
        )
    )


def is_missing(df: DataFrame, name: str) -> str:
    """Return a SQL predicate that is true where the column is null or NaN."""
    column = quoted(name)
    if _is_floating(df, name):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def nan_to_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0 in the given columns."""
    float_cols = {name for name in names if _is_floating(df, name)}

    def normalise_column(name: str) -> str:
        column = quoted(name)
        return (
            f"nanvl({column}, NULL) + 0F AS {column}" if name in float_cols else column
        )

    return df.selectExpr(*map(normalise_column, df.columns))


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)
