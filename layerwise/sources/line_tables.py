"""Line tables: landing files archived as rows of `file_name`, `line_number` and `line_text`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from layerwise.functions.delimited import (
    is_blank,
    strip_byte_order_mark,
    strip_carriage_return,
)
from layerwise.operators.joins import GroupTable
from layerwise.sources.headers import (
    add_refusal_reasons,
    describe_headers,
    max_field_count_aggregates,
    field_count_exprs,
)

# Approximate number of lines per part file, assuming evenly spaced line numbers.
PART_LINES = 2**17

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_files(lines_df: DataFrame, folder: str, *partition_columns: str) -> None:
    """Write archived lines as CSV files in a new landing folder.

    Each file is split into numbered parts so that large files can be processed in parallel;
    `Landing` reads the parts as one file. Readers strip a leading byte-order mark (BOM) from every
    part, so a BOM is prepended to each part after the first. `partition_columns` further partition
    the output into subfolders.
    """
    file_stats_df = lines_df.groupBy("file_name").agg(
        count("*").alias("size"),
        F.min("line_number").alias("first"),
        F.max("line_number").alias("last"),
    )
    relative_position = "(DOUBLE(line_number) - first) / (DOUBLE(last) - first + 1)"
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns, "part").orderBy("line_number")
    )
    (
        GroupTable(file_stats_df, ["file_name"], weight="size")
        .attach_to(lines_df, spread=["line_number"])
        .selectExpr("*", f"floor({relative_position} * size / {PART_LINES}) AS number")
        .selectExpr("*", "concat(number, '-of-(', file_name, ')') AS part")
        .withColumn(
            "mark", when((row_number == 1) & (col("number") > 0), _BYTE_ORDER_MARK)
        )
        .sortWithinPartitions(*partition_columns, "part", "line_number")
        .select(*partition_columns, "part", concat_ws("", "mark", "line_text"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_columns, "part")
        .text(folder, lineSep="\n")
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header metadata, `refusal` reason if any, and `line_count`.

    The header is the first non-blank line. A BOM counts as text except at the start of the file,
    and the first line number is only known after aggregating. The aggregation therefore computes
    two candidates: the first non-blank line, and the first that is non-blank without its BOM.
    """
    text_without_bom = strip_byte_order_mark("line_text")

    def first_non_blank_line_expr(text_expr: str) -> str:
        return f"min(IF({is_blank(text_expr)}, NULL, struct(line_number, line_text)))"

    def line_text_expr(line_column: str) -> str:
        text_expr = f"{line_column}.line_text"
        return f"IF({line_column}.line_number = start, {strip_byte_order_mark(text_expr)}, {text_expr})"

    files_df = (
        lines_df.selectExpr("*", *field_count_exprs(text_without_bom))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.min("line_number").alias("start"),
            expr(first_non_blank_line_expr("line_text")).alias("any_text"),
            expr(first_non_blank_line_expr(text_without_bom)).alias("more_text"),
            *max_field_count_aggregates(),
        )
        .selectExpr(
            "*",
            f"IF({is_blank(line_text_expr('any_text'))}, more_text, any_text) AS found",
        )
        .selectExpr(
            "* EXCEPT (start, any_text, more_text, found)",
            "found.line_number AS header_line",
            f"{strip_carriage_return(line_text_expr('found'))} AS header",
        )
    )
    return add_refusal_reasons(describe_headers(files_df))


def index_files(lines_df: DataFrame, *extra_exprs: str) -> GroupTable:
    """Materialize `describe_files` plus the SQL `extra_exprs` as a lookup keyed by file name."""
    files_df = describe_files(lines_df).selectExpr("*", *extra_exprs)
    return GroupTable(files_df, ["file_name"], weight="line_count")


def data_lines(lines_df: DataFrame, files: GroupTable) -> DataFrame:
    """Return the non-blank lines after each header as `text`, joined with their file's metadata."""
    return (
        files.attach_to(
            lines_df.filter(f"NOT {is_blank('line_text')}"), spread=["line_number"]
        )
        .filter("line_number > header_line")
        .selectExpr("*", f"{strip_carriage_return('line_text')} AS text")
    )
