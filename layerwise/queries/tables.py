"""Access to the tables in a data directory.

- `landing_lines`: examination CSV files, archived as one row per line.
- `export_lines`: machine-generated files in the same format, with multiline quoted fields.
- `bronze_records`: a Bronze layer of raw strings, and `bronze_resends`: new versions of its rows.
- `typed_records`: a typed but unvalidated Bronze layer.
- `silver_records`: a Silver layer, and `gold_candidates`: records with externally assigned IDs.
- `quality_rules` and `band_edges`: alternative rule sets and binning schemes.
- `orders` and `lineitem`: sales data.
"""

from pyspark.sql import DataFrame, SparkSession

from layerwise.lineage import SOURCE_ORDER
from layerwise.operators.coercion import coerce_numbers
from layerwise.operators.features import add_features
from layerwise.operators.rules import filter_valid
from layerwise.plans.layout import Layout
from layerwise.presets import EXAMINATIONS
from layerwise.sources.layers import read_layer
from layerwise.sources.line_tables import write_files
from layerwise.sources.scratch import scratch_folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory. Empty tables are allowed."""
    return read_layer(spark, table_path(data_dir, table_name), allow_empty=True)


def read_typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `bronze_records` and cast its clinical columns to numeric types."""
    return coerce_numbers(read_table(spark, data_dir, "bronze_records"), EXAMINATIONS)


def read_analysis_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of `silver_records` with source order columns and Gold features."""
    valid_df = filter_valid(
        read_table(spark, data_dir, "silver_records"), EXAMINATIONS.rules
    )
    return add_features(
        valid_df.select(*SOURCE_ORDER, *EXAMINATIONS.columns), EXAMINATIONS.derived
    )


def restore_landing(
    spark: SparkSession, data_dir: str, table_name: str = "landing_lines"
) -> str:
    """Write the files of a line table to a new landing directory and return its path."""
    landing_dir = f"{scratch_folder(spark, 'landing')}/files"
    write_files(read_table(spark, data_dir, table_name), landing_dir)
    return landing_dir


def create_scratch_layout(spark: SparkSession) -> Layout:
    """Create a layout of temporary layer paths for a single run."""
    return Layout.under(scratch_folder(spark, "layers"))
