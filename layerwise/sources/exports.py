"""Read CSV exports with multiline quoted fields, without being limited to one task per file.

Whether a line starts inside quotes depends on all preceding lines. However, each line is a
transition between two quote states, and transitions compose. Each block of lines is therefore
evaluated for both start states, and a pass over one row per block resolves the actual state.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    last,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from layerwise.functions.delimited import (
    parse_column_names,
    has_unclosed_quote,
    is_blank,
    strip_carriage_return,
)
from layerwise.lineage import LINEAGE_COLUMNS, ROW_NUMBER, SOURCE_FILE, SOURCE_ORDER
from layerwise.operators.joins import GroupTable
from layerwise.sources.headers import (
    add_refusal_reasons,
    collect_column_names,
    parse_by_name,
    max_field_count_aggregates,
    field_count_exprs,
    column_positions_expr,
)
from layerwise.sources.landing import Delivery, Landing
from layerwise.sources.scratch import stage

UNCLOSED_QUOTE = "unclosed_quote"

# Lines are processed in blocks of 2**BLOCK_BITS.
BLOCK_BITS = 16

_BLOCK_KEY = [SOURCE_FILE, "block"]
_QUOTE_STATES = ("outside", "inside")


@dataclass(frozen=True)
class Exports(Delivery):
    """A `Delivery` that also lists all `files`, with their `names`, `refusal` and `data_rows`."""

    files: DataFrame


def read_exports(landing: Landing) -> Exports:
    """Parse CSV files by header name, allowing quoted fields to span multiple lines.

    Files that end inside quotes are also rejected. Empty column names become `unnamed:_<index>`,
    and source columns whose names collide with lineage columns are dropped.
    """
    lines_df = stage(_scan_quote_states(landing.read_delimited_lines()))
    block_lookup = GroupTable(
        _resolve_block_states(lines_df), _BLOCK_KEY, weight="lines"
    )
    records_df = stage(
        _assemble_records(block_lookup.attach_to(lines_df, spread=["line_number"]))
    )
    files_df = stage(_describe_files(records_df, block_lookup.rows))

    readable_df = files_df.filter("refusal IS NULL AND data_rows > 0")
    columns = [
        name
        for name in collect_column_names(readable_df)
        if name not in LINEAGE_COLUMNS
    ]
    positions_df = readable_df.selectExpr(
        SOURCE_FILE, "data_rows", column_positions_expr(columns)
    )
    data_df = GroupTable(positions_df, [SOURCE_FILE], weight="data_rows").attach_to(
        records_df.filter(f"{ROW_NUMBER} > 0"), spread=[ROW_NUMBER]
    )
    return Exports(
        rows=parse_by_name(data_df, columns, *SOURCE_ORDER),
        row_count=readable_df.agg(F.sum("data_rows")).first()[0] or 0,
        refused_files=files_df.filter("refusal IS NOT NULL").select(
            SOURCE_FILE, "refusal"
        ),
        doubtful_files=files_df.select(SOURCE_FILE).limit(0),
        files=files_df,
    )


def _scan_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's start/end quote states and running row count, for both block start states."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_number")
    quoted_line = """concat('"', line_text)"""
    lines_df = lines_df.withColumnRenamed("file_name", SOURCE_FILE).selectExpr(
        "*",
        f"shiftright(line_number, {BLOCK_BITS}) AS block",
        f"{has_unclosed_quote('line_text', 'separator')} AS outside",
        f"""NOT contains(line_text, '"') OR {has_unclosed_quote(quoted_line, "separator")} AS inside""",
    )
    lines_df = _compose_transitions(lines_df, block_window)
    for state in _QUOTE_STATES:
        ends_row = expr(f"INT(NOT {state} AND NOT {is_blank('line_text')})")
        starts_in_quotes = lag(state, default=state == "inside").over(block_window)
        row_count = F.sum(ends_row).over(block_window)
        lines_df = lines_df.withColumns(
            {f"was_{state}": starts_in_quotes, f"rows_{state}": row_count}
        )
    return lines_df


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the `outside` and `inside` transitions cumulatively from the window's first row.

    A transition preserves, toggles or sets the state. The resulting state is the last value set,
    inverted once for each subsequent toggle.
    """
    is_flipped = count_if(expr("outside AND NOT inside")).over(window) % 2 == 1
    last_set = last(
        expr("IF(outside = inside, outside <> flipped, NULL)"), ignorenulls=True
    )
    df = df.withColumn("flipped", is_flipped).withColumn("set", last_set.over(window))
    states = {
        state: expr(f"nvl(set, {state == 'inside'}) <> flipped")
        for state in _QUOTE_STATES
    }
    return df.withColumns(states).drop("flipped", "set")


def _resolve_block_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each block's start state and row offset, and whether its file ends inside quotes."""
    file_window = Window.partitionBy(SOURCE_FILE)
    ordered_window = file_window.orderBy("block")
    end_columns = [*_QUOTE_STATES, *(f"rows_{state}" for state in _QUOTE_STATES)]
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"),
        *(max_by(name, "line_number").alias(name) for name in end_columns),
    )
    return (
        _compose_transitions(blocks_df, ordered_window)
        .withColumn("starts_inside", lag("outside", default=False).over(ordered_window))
        .select(
            *_BLOCK_KEY,
            "lines",
            "starts_inside",
            (
                F.sum(_select_by_start_state("rows_")).over(ordered_window)
                - _select_by_start_state("rows_")
            ).alias("rows_before"),
            max_by("outside", "block").over(file_window).alias("is_unclosed"),
        )
    )


def _select_by_start_state(prefix: str = "") -> Column:
    return expr(f"IF(starts_inside, {prefix}inside, {prefix}outside)")


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble the `text` of each header and data row. Only multiline records are shuffled."""
    row_number = (
        col("rows_before")
        + _select_by_start_state("rows_")
        - when(_select_by_start_state(), 0).otherwise(1)
    )
    lines_df = lines_df.filter("NOT is_unclosed").withColumn(ROW_NUMBER, row_number)
    record_key = [*SOURCE_ORDER, "separator"]
    is_multiline = _select_by_start_state() | _select_by_start_state("was_")
    single_line_df = (
        lines_df.filter(~is_multiline)
        .filter(f"NOT {is_blank('line_text')}")
        .select(*record_key, "line_text")
    )
    sorted_lines = sort_array(collect_list(struct("line_number", "line_text")))
    multiline_df = (
        lines_df.filter(is_multiline)
        .groupBy(*record_key)
        .agg(array_join(sorted_lines["line_text"], "\n"))
    )
    return single_line_df.union(multiline_df).selectExpr(
        *record_key, f"{strip_carriage_return('line_text')} AS text"
    )


def _describe_files(records_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    file_stats_df = (
        records_df.selectExpr("*", *field_count_exprs("text"))
        .groupBy(SOURCE_FILE, "separator")
        .agg(
            F.max(ROW_NUMBER).alias("data_rows"),
            F.max(when(col(ROW_NUMBER) == 0, col("text"))).alias("header"),
            *max_field_count_aggregates(),
        )
    )
    names_expr = f"""transform(coalesce({parse_column_names("header", "separator")}, array()),
        (name, place) -> IF(name = '', concat('unnamed:_', place), name))"""
    files_df = (
        blocks_df.select(SOURCE_FILE, "is_unclosed")
        .distinct()
        .join(file_stats_df, SOURCE_FILE, "left")
        .selectExpr("*", f"{names_expr} AS names")
        .selectExpr("*", "size(array_distinct(names)) < size(names) AS names_collide")
    )
    return add_refusal_reasons(files_df).selectExpr(
        SOURCE_FILE,
        "names",
        f"IF(is_unclosed, '{UNCLOSED_QUOTE}', refusal) AS refusal",
        "coalesce(data_rows, 0) AS data_rows",
    )
