"""Parse CSV headers and map fields to columns by name or by position.

A file's delimiter is unknown until its header is found, so the header scan counts each line's
fields under both delimiters. This avoids a second pass to find lines with too many fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, collect_set, desc, mode
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from layerwise.errors import SchemaError
from layerwise.functions.delimited import (
    parse_column_names,
    detect_separator,
    count_fields,
    split_fields,
)
from layerwise.functions.numbers import parse_strict_integer, parse_strict_real
from layerwise.functions.sql import array_literal, isolate_codegen, literal, quoted

REPEATED_NAMES = "repeated_column_names"
LONG_LINES = "long_lines"

# This many distinct column names indicates headerless files and is too wide for any table.
COLUMN_NAME_LIMIT = 20_000


def field_count_exprs(line_expr: str) -> list[str]:
    """Build SQL expressions for a line's `comma_fields` and `semicolon_fields` counts."""
    return [
        f"{count_fields(line_expr, ',')} AS comma_fields",
        f"{count_fields(line_expr, ';')} AS semicolon_fields",
    ]


def max_field_count_aggregates() -> list[Column]:
    """Build aggregates for the maximum of each `field_count_exprs` column, keeping its name.

    Collecting the few distinct counts makes Spark use object hash aggregation. A plain `max`
    alongside a string aggregate would sort every line first.
    """
    count_columns = ("comma_fields", "semicolon_fields")
    return [array_max(collect_set(name)).alias(name) for name in count_columns]


def describe_headers(files_df: DataFrame) -> DataFrame:
    """Add `separator`, `names` and `names_collide` from each file's `header` (null if missing)."""
    return (
        files_df.selectExpr("*", f"{detect_separator('header')} AS separator")
        .selectExpr(
            "*",
            f"coalesce({parse_column_names('header', 'separator')}, array()) AS names",
        )
        .selectExpr("*", "size(array_distinct(names)) < size(names) AS names_collide")
    )


def add_refusal_reasons(files_df: DataFrame) -> DataFrame:
    """Add `refusal` (null for readable files) from header metadata and maximum field counts."""
    return files_df.selectExpr(
        "*",
        f"""CASE
            WHEN names_collide THEN '{REPEATED_NAMES}'
            WHEN header IS NOT NULL
                AND IF(separator = ';', semicolon_fields, comma_fields) > size(names)
                THEN '{LONG_LINES}'
        END AS refusal""",
    )


def collect_column_names(files_df: DataFrame) -> list[str]:
    """Collect the distinct column `names`, ordered by most common position with rare ones last."""
    name_stats = (
        files_df.selectExpr("posexplode(names) AS (place, name)")
        .groupBy("name")
        .agg(
            F.count("*").alias("files"),
            mode("place", deterministic=True).alias("place"),
        )
        .orderBy(desc("files"))
        .take(COLUMN_NAME_LIMIT)
    )
    if len(name_stats) == COLUMN_NAME_LIMIT:
        raise SchemaError(
            f"The headers hold {COLUMN_NAME_LIMIT} or more different column names."
        )
    ranked = sorted(
        (count < name_stats[0].files / 2, position, name)
        for name, count, position in name_stats
    )
    return [name for *_, name in ranked]


def column_positions_expr(columns: Sequence[str]) -> str:
    """Build SQL for `slots`: the index of each of `columns` in a file's `names` (-1 if absent)."""
    return f"transform({array_literal(columns)}, name -> INT(array_position(names, name)) - 1) AS slots"


def parse_by_name(
    lines_df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Split `text` on `separator` and select `columns` as strings, using the indexes in `slots`.

    Fields that are empty, or missing from the line or header, become null. `extra_exprs` are
    additional SQL expressions to select, which may reference the line's `fields`.
    """
    column_exprs = [
        f"nullif(get(fields, slots[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
    fields_df = lines_df.selectExpr(
        "*", f"{split_fields('text', 'separator')} AS fields"
    )
    return fields_df.selectExpr(*column_exprs, *extra_exprs)


def parse_by_position(
    lines_df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Split `text` on commas and strictly cast the fields to `schema` by position.

    Missing or unparseable fields become null, and extra fields are dropped.
    """
    column_exprs = [
        f"{_cast_field(f'get(fields, {index})', field)} AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    ]
    fields_df = lines_df.selectExpr(
        "*", f"{split_fields('text', literal(','))} AS fields"
    )
    return fields_df.selectExpr(*column_exprs, *extra_exprs)


def _cast_field(value_expr: str, field: StructField) -> str:
    sql_type = field.dataType.simpleString()
    if isinstance(field.dataType, IntegralType):
        return isolate_codegen(parse_strict_integer(value_expr, sql_type))
    if isinstance(field.dataType, DoubleType):
        return parse_strict_real(value_expr)
    return f"TRY_CAST(nullif({value_expr}, '') AS {sql_type})"
