"""Pre-refresh checks on landing files. Each takes a line table and never raises on bad data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from layerwise.contract import TableContract
from layerwise.functions.delimited import split_fields
from layerwise.functions.numbers import is_fraction
from layerwise.functions.sql import array_literal
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.dedup import aggregate_by
from layerwise.operators.inference import MISSING, cell_type_rank, inferred_type
from layerwise.operators.rules import filter_valid
from layerwise.plans.lean import declared_schema
from layerwise.sources.headers import (
    parse_by_name,
    parse_by_position,
    column_positions_expr,
)
from layerwise.sources.line_tables import data_lines, describe_files, index_files


def check_headers(lines_df: DataFrame, contract: TableContract) -> DataFrame:
    """Report each file's delimiter, normalised column names and missing contract columns."""
    return describe_files(lines_df).selectExpr(
        "file_name",
        "separator AS field_separator",
        "size(names) AS column_count",
        "concat_ws('|', names) AS column_names",
        f"concat_ws('|', array_except({array_literal(contract.columns)}, names)) AS missing_columns",
        "names_collide",
    )


def check_rows(lines_df: DataFrame, contract: TableContract) -> DataFrame:
    """Count each file's blank, short and long lines, and its fractional values in integer columns.

    The `verdict` is the first of `empty`, `long_lines` and `fractions` that applies, otherwise `ok`.
    """
    # Look up fields by position, because a rejected file may have duplicate integer columns.
    is_integer = f"array_contains({array_literal(contract.integers)}, name)"
    positions_sql = f"transform(names, (name, i) -> IF({is_integer}, i, NULL))"
    file_index = index_files(lines_df, f"array_compact({positions_sql}) AS slots")
    fraction_count_sql = (
        f"size(filter(slots, slot -> {is_fraction('get(fields, slot)')}))"
    )
    counts_df = (
        data_lines(lines_df, file_index)
        .selectExpr("*", f"{split_fields('text', 'separator')} AS fields")
        .selectExpr(
            "file_name",
            "size(fields) - size(names) AS surplus",
            f"{fraction_count_sql} AS fractions",
        )
        .groupBy("file_name")
        .agg(
            expr("count(*) AS data_lines"),
            expr("count_if(surplus < 0) AS short_lines"),
            expr("count_if(surplus > 0) AS long_lines"),
            expr("sum(IF(surplus <= 0, fractions, 0)) AS fraction_cells"),
        )
    )
    verdict_sql = """CASE
        WHEN data_lines = 0 THEN 'empty'
        WHEN long_lines > 0 THEN 'long_lines'
        WHEN fraction_cells > 0 THEN 'fractions'
        ELSE 'ok'
    END"""
    return (
        file_index.rows.selectExpr(
            "file_name", "line_count - INT(header IS NOT NULL) AS body_lines"
        )
        .join(counts_df, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "body_lines - data_lines AS blank_lines",
            *counts_df.columns[1:],
            f"{verdict_sql} AS verdict",
        )
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the common type and count missing values for each column of every readable file."""
    type_rank_sql = f"{cell_type_rank('cell')} AS rank"
    return (
        data_lines(lines_df, index_files(lines_df))
        .filter("refusal IS NULL")
        .selectExpr(
            "file_name", "names", f"{split_fields('text', 'separator')} AS fields"
        )
        .selectExpr("file_name", "fields", "posexplode(names) AS (slot, column_name)")
        .selectExpr("file_name", "slot", "column_name", "get(fields, slot) AS cell")
        .selectExpr(
            "file_name", "slot + 1 AS column_position", "column_name", type_rank_sql
        )
        .groupBy("file_name", "column_position", "column_name")
        .agg(
            expr(f"{inferred_type('rank')} AS inferred_type"),
            expr(f"count_if(rank = {MISSING}) AS missing_cells"),
        )
    )


def reconcile_refreshes(lines_df: DataFrame, contract: TableContract) -> DataFrame:
    """Return the valid records produced by either the audited or the lean refresh, but not both.

    `found_by` identifies that refresh, `first_file` is the first file it reads the record from, and
    `line_count` is the number of lines it parses into that record.
    """
    data_df = data_lines(
        lines_df, index_files(lines_df, column_positions_expr(contract.columns))
    )
    parsed_by_refresh = {
        "audited": parse_by_name(
            data_df.filter("refusal IS NULL"), contract.columns, "file_name"
        ),
        "lean": parse_by_position(data_df, declared_schema(contract), "file_name"),
    }
    audited_df, lean_df = (
        filter_valid(coerce_numbers(df, contract), contract.rules).withColumn(
            "side", lit(refresh)
        )
        for refresh, df in parsed_by_refresh.items()
    )
    records_df = aggregate_by(
        audited_df.unionByName(lean_df),
        contract.fields,
        F.min("side").alias("found_by"),
        F.max("side").alias("also_found_by"),
        F.min("file_name").alias("first_file"),
        count("*").alias("line_count"),
    )
    return records_df.filter("found_by = also_found_by").drop("also_found_by")
