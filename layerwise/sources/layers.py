"""Read and write Parquet layers, which are overwritten on each run, and small CSV reports."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerwise.errors import EmptyInputError
from layerwise.sources.filesystem import require_path, require_replaceable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredLayer:
    """A job's stored output. `rows` reads the written files, so using it never reruns the job."""

    path: str
    rows: DataFrame
    row_count: int


def read_layer(
    spark: SparkSession, path: str, *, allow_empty: bool = False
) -> DataFrame:
    """Read a stored layer; raise `FileNotFoundError` if missing or `EmptyInputError` if empty."""
    require_path(spark, path)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyInputError(
                f"The folder {path} holds no Parquet file."
            ) from error
        raise
    if not allow_empty and df.isEmpty():
        raise EmptyInputError(f"The layer at {path} holds no rows.")
    return df


def write_layer(
    df: DataFrame, path: str, layer_name: str, row_count: int | None = None
) -> StoredLayer:
    """Overwrite the layer at `path`, even if `df` is empty, and log its row count and schema.

    If `row_count` is not provided, it is read from the Parquet footers.
    """
    require_replaceable(df.sparkSession, path)
    stored_df = write_and_reload(df, path)
    if row_count is None:
        row_count = stored_df.count()
    log.info(
        "%s: %d rows and %d columns stored at %s (%s)",
        layer_name,
        row_count,
        len(stored_df.columns),
        path,
        ", ".join(f"{column} {sql_type}" for column, sql_type in stored_df.dtypes),
    )
    return StoredLayer(path, stored_df, row_count)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    report_df: DataFrame, path: str, *, single_file: bool = True
) -> DataFrame:
    """Overwrite `path` with CSV, including a header. Use `single_file` only for small reports."""
    require_replaceable(report_df.sparkSession, path)
    (report_df.coalesce(1) if single_file else report_df).write.csv(
        path, mode="overwrite", header=True
    )
    return report_df.sparkSession.read.csv(path, schema=report_df.schema, header=True)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
