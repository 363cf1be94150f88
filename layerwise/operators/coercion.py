"""Type coercion for the raw values of a contract's columns."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, IntegralType

from layerwise.contract import Kind, TableContract
from layerwise.errors import FractionError
from layerwise.functions.numbers import FRACTION_MESSAGE, lenient_integer, lenient_real
from layerwise.functions.sql import isolate_codegen, column_list, quoted


def coerce_numbers(
    df: DataFrame, contract: TableContract, *, fail_on_fractions: bool = False
) -> DataFrame:
    """Cast the contract's numeric columns that are present in `df` to bigint or double.

    Unparseable values and NaN become null. Fractional values in integer columns also become null,
    or raise an error if `fail_on_fractions` is set. All rows and other columns are preserved.
    """
    kinds = {
        spec.name: spec.kind
        for spec in contract.fields
        if spec.kind is not Kind.UNCHANGED
    }
    casts = {
        field.name: _numeric_cast_sql(
            field.name, field.dataType, kinds[field.name], fail_on_fractions
        )
        for field in df.schema
        if field.name in kinds
    }
    if not casts:
        return df
    other_cols = [quoted(name) for name in df.columns if name not in casts]
    typed_df = df.selectExpr(
        *other_cols, *(f"{sql} AS {quoted(name)}" for name, sql in casts.items())
    )
    # Predicate pushdown copies a projected expression into every filter condition that uses it.
    # This one-row generator blocks the pushdown, so each value is parsed only once.
    parsed_df = typed_df.selectExpr(
        *other_cols, f"inline(array(struct({column_list(casts)})))"
    )
    return parsed_df.selectExpr(*map(quoted, df.columns))


def _numeric_cast_sql(
    name: str, source_type: DataType, kind: Kind, fail_on_fractions: bool
) -> str:
    column = quoted(name)
    if isinstance(source_type, IntegralType):
        return f"CAST({column} AS {'BIGINT' if kind is Kind.INTEGER else 'DOUBLE'})"
    if isinstance(source_type, DoubleType) and kind is Kind.REAL:
        return f"nanvl({column}, NULL) + 0D"
    string_sql = (
        column if source_type.typeName() == "string" else f"CAST({column} AS STRING)"
    )
    if kind is Kind.REAL:
        return isolate_codegen(lenient_real(string_sql))
    return isolate_codegen(
        lenient_integer(string_sql, fail_as=name if fail_on_fractions else None)
    )


@contextmanager
def fraction_errors() -> Iterator[None]:
    """Re-raise Spark errors caused by `fail_on_fractions` in this block as `FractionError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"{FRACTION_MESSAGE} [^:]+: \s*[-+.\d]\S*", str(error)):
            raise FractionError(match[0]) from error
        raise
