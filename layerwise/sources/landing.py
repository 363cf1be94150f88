"""Read a landing directory of CSV files that differ in delimiter, column order and spelling.

Spark's CSV reader uses one dialect for all files and cannot number lines, so the directory is
scanned twice as text splits. The first pass aggregates each split to its line count and first
line, which determine each file's header and each split's starting row number. The second pass
joins this metadata to the lines and parses their fields. No file is limited to a single task.

Files are identified by their relative path. A large file may also be delivered in parts, each in a
`part=<number>-of-(<name>)` directory; only the first has the header. Spark cannot read files whose
names start with `_` or `.` or end in `._COPYING_`, so these are reported instead.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from layerwise.functions.delimited import (
    detect_separator,
    has_unclosed_quote,
    is_blank,
    strip_carriage_return,
)
from layerwise.functions.sql import literal, percent_decode
from layerwise.lineage import ROW_NUMBER, SOURCE_FILE, SOURCE_ORDER, METADATA_COLUMNS
from layerwise.operators.joins import broadcast_if_small, estimate_row_bytes
from layerwise.session import SMALL_FILE_SETTINGS, default_settings, local_settings
from layerwise.sources.filesystem import full_uri, require_path, list_hidden_paths
from layerwise.sources.headers import (
    add_refusal_reasons,
    collect_column_names,
    parse_by_name,
    parse_by_position,
    describe_headers,
    max_field_count_aggregates,
    field_count_exprs,
    column_positions_expr,
)
from layerwise.sources.layers import create_small_dataframe
from layerwise.sources.scratch import stage_with_metrics

log = logging.getLogger(__name__)

# Column that stores fields with empty or reserved header names as a JSON object.
OTHER_FIELDS = "_other_fields"
HIDDEN_NAME = "hidden_name"

_SPLIT_KEY = ["path", "split_start"]
_FILE_PART_PATTERN = literal(r"/part=([0-9]{1,18})-of-\(([^/]*)\)/[^/]+\z")


@dataclass(frozen=True)
class Delivery:
    """Result of reading by header: rows from readable files, and rejected files with reasons.

    `doubtful_files` were read, but contain a line with an unclosed quote.
    """

    rows: DataFrame
    row_count: int
    refused_files: DataFrame
    doubtful_files: DataFrame


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read raw lines with their file path and split offset. Byte-order marks are dropped."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value",
    )


class Landing:
    """Landing directory reader over `scan_text` output. Splits must be stable across scans."""

    def __init__(self, text_df: DataFrame, folder: str):
        self._root = full_uri(text_df.sparkSession, folder).rstrip("/") + "/"
        self._text, self._folder = text_df, folder

    def read_by_header(self) -> Delivery:
        """Read fields as strings under normalised header names. Empty fields become null.

        An entire file is rejected if it has duplicate column names or a line with extra fields.
        """
        lines_df = self._filled_lines()
        quote_checks = (
            f"IF({has_unclosed_quote('text', sep)}, {sep}, '')"
            for sep in map(literal, ",;")
        )
        splits_df = self._describe_splits(
            lines_df.selectExpr(
                "*",
                *field_count_exprs("text"),
                f"concat({', '.join(quote_checks)}) AS open_at",
            ),
            min_by("text", "position").alias("first_line"),
            concat_ws("", collect_set("open_at")).alias("open_at"),
            *max_field_count_aggregates(),
        )
        index = _SplitIndex(_add_file_metadata(splits_df), readable="refusal IS NULL")
        files_df = index.splits.filter("lines_before = 0")
        header_names = collect_column_names(files_df.filter("refusal IS NULL"))
        columns = [
            name
            for name in header_names
            if name not in {"", OTHER_FIELDS, *METADATA_COLUMNS}
        ]

        data_df = index.number(lines_df, column_positions_expr(columns)).filter(
            f"{ROW_NUMBER} > 0 AND refusal IS NULL"
        )
        other_fields = (
            [f"{_other_fields()} AS {OTHER_FIELDS}"] if columns != header_names else []
        )
        rejected_df = files_df.filter("refusal IS NOT NULL").select(
            SOURCE_FILE, "refusal"
        )
        return Delivery(
            rows=parse_by_name(data_df, columns, *other_fields, *SOURCE_ORDER),
            row_count=index.data_line_count,
            refused_files=rejected_df,
            doubtful_files=files_df.filter("refusal IS NULL AND has_open_quote").select(
                SOURCE_FILE
            ),
        )

    def read_by_position(self, schema: StructType) -> DataFrame:
        """Map fields to `schema` by position, skipping headers. No files are rejected."""
        lines_df = self._filled_lines()
        data_df = (
            _SplitIndex(self._describe_splits(lines_df))
            .number(lines_df)
            .filter(f"{ROW_NUMBER} > 0")
        )
        return parse_by_position(data_df, schema, *SOURCE_ORDER)

    def read_lines(self) -> DataFrame:
        """Read all lines, including blank ones, as `file_name`, `line_number` and `line_text`."""
        return self.read_delimited_lines().drop("separator")

    def read_delimited_lines(self) -> DataFrame:
        """Return the output of `read_lines` plus each file's `separator`."""
        lines_df = _add_positions(self._text)
        first_line = min_by("value", expr(f"IF({is_blank('value')}, NULL, position)"))
        header = min_by(
            "first_line", expr("IF(first_line IS NULL, NULL, lines_before)")
        )
        splits_df = (
            self._describe_splits(lines_df, first_line.alias("first_line"))
            .withColumn("first_line", header.over(Window.partitionBy(SOURCE_FILE)))
            .selectExpr(
                "* EXCEPT (first_line)",
                f"{detect_separator('first_line')} AS separator",
            )
        )
        numbered_df = _SplitIndex(splits_df).number(lines_df)
        return numbered_df.selectExpr(
            f"{SOURCE_FILE} AS file_name",
            f"{ROW_NUMBER} + 1 AS line_number",
            "value AS line_text",
            "separator",
        )

    def hidden_files(self) -> DataFrame:
        """List files and subdirectories that Spark ignores, with `HIDDEN_NAME` as the `refusal`."""
        spark = self._text.sparkSession
        paths = [
            (full_uri(spark, path),) for path in list_hidden_paths(spark, self._folder)
        ]
        return create_small_dataframe(spark, paths, "path string").selectExpr(
            f"{_file_name(self._root)} AS {SOURCE_FILE}", f"'{HIDDEN_NAME}' AS refusal"
        )

    def _filled_lines(self) -> DataFrame:
        non_blank_df = _add_positions(self._text.filter(f"NOT {is_blank('value')}"))
        return non_blank_df.selectExpr(
            *_SPLIT_KEY, "position", f"{strip_carriage_return('value')} AS text"
        )

    def _describe_splits(self, lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per split, with its source file and line offset in that file."""
        part_number = expr(
            f"BIGINT(nullif(regexp_extract(path, {_FILE_PART_PATTERN}, 1), ''))"
        )
        running_line_count = F.sum("line_count").over(
            Window.partitionBy(SOURCE_FILE).orderBy(part_number, *_SPLIT_KEY)
        )
        return (
            lines_df.groupBy(*_SPLIT_KEY)
            .agg(
                count("*").alias("line_count"),
                F.min("position").alias("start"),
                *extra_aggs,
            )
            .withColumn(SOURCE_FILE, expr(_file_name(self._root)))
            .withColumn("lines_before", running_line_count - col("line_count"))
        )


def warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Log a warning if Spark ignores any paths, for jobs that do not report rejected files."""
    if hidden_paths := list_hidden_paths(spark, folder):
        log.warning(
            "%d paths have names that Spark does not read, as %s",
            len(hidden_paths),
            hidden_paths[0],
        )


@contextmanager
def open_landing(spark: SparkSession, folder: str) -> Iterator[Landing]:
    """Open a landing directory, or a single file, for the duration of the context.

    Spark sizes splits by the number of available cores. The minimum partition count is pinned so
    that both passes see the same splits even if executors are added or removed between them.
    """
    require_path(spark, folder)
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(
        spark, split_settings | SMALL_FILE_SETTINGS | local_settings(spark)
    ):
        yield Landing(scan_text(spark.read, folder), folder)


class _SplitIndex:
    """Per-split metadata materialised by the first pass."""

    def __init__(self, splits_df: DataFrame, readable: str = "true"):
        data_lines_expr = f"IF({readable}, line_count - INT(lines_before = 0), 0)"
        self.splits, (self._size, self.data_line_count) = stage_with_metrics(
            splits_df,
            size=f"coalesce(sum({estimate_row_bytes(splits_df)}), 0)",
            data_lines=f"coalesce(sum({data_lines_expr}), 0)",
        )

    def number(self, lines_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Join lines to split metadata extended by SQL `extra_exprs`, and number them from 0."""
        splits_df = self.splits.selectExpr("*", *extra_exprs)
        splits_df = broadcast_if_small(splits_df, self._size, self.data_line_count)
        row_number_expr = """IF(position >= start AND position < start + line_count,
            lines_before + position - start,
            raise_error(concat('A landing file changed while it was read: ', path)))"""
        return lines_df.join(splits_df, _SPLIT_KEY, "left").selectExpr(
            "*", f"{row_number_expr} AS {ROW_NUMBER}"
        )


def _add_positions(text_df: DataFrame) -> DataFrame:
    """Add `position` IDs. Right after a scan, they are consecutive per split and retry-stable."""
    return text_df.withColumn("position", monotonically_increasing_id())


def _add_file_metadata(splits_df: DataFrame) -> DataFrame:
    """Replace per-split statistics with the file-level `separator`, `names` and `refusal`."""
    file_window = Window.partitionBy(SOURCE_FILE)
    file_stats = {
        "header": min_by("first_line", "lines_before").over(file_window),
        "comma_fields": F.max("comma_fields").over(file_window),
        "semicolon_fields": F.max("semicolon_fields").over(file_window),
    }
    metadata_df = add_refusal_reasons(
        describe_headers(splits_df.withColumns(file_stats))
    )
    has_open_quote = bool_or(contains("open_at", "separator")).over(file_window)
    metadata_df = metadata_df.withColumn("has_open_quote", has_open_quote)
    return metadata_df.drop(*file_stats, "first_line", "names_collide", "open_at")


def _file_name(root: str) -> str:
    # Part directory names are escaped twice: once by Spark's writer and again as a URI.
    multipart_name = percent_decode(
        percent_decode(f"regexp_extract(path, {_FILE_PART_PATTERN}, 2)")
    )
    relative_path = percent_decode(f"substring(path, {len(root) + 1})")
    base_name = percent_decode("substring_index(path, '/', -1)")
    return f"""CASE
        WHEN path RLIKE {_FILE_PART_PATTERN} THEN {multipart_name}
        WHEN startswith(path, {literal(root)}) THEN {relative_path}
        ELSE {base_name}
    END"""


def _other_fields() -> str:
    unmapped_values = "transform(names, (name, i) -> IF(array_contains(slots, i), NULL, get(fields, i)))"
    non_empty_fields = f"map_filter(map_from_arrays(names, {unmapped_values}), (name, value) -> value <> '')"
    return f"nullif(to_json({non_empty_fields}), '{{}}')"
