"""Lineage metadata columns that record each row's source and when each layer processed it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from layerwise.functions.sql import percent_decode, quoted

SOURCE_FILE = "_source_file"
ROW_NUMBER = "_source_row_number"
INGESTED_AT = "_ingestion_timestamp_utc"
SILVER_PROCESSED_AT = "_silver_processed_timestamp_utc"
GOLD_PROCESSED_AT = "_gold_processed_timestamp_utc"
REJECTION_REASON = "_rejection_reason"
BATCH_ID = "_batch_id"
RESEND_ID = "resend_id"

LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT, ROW_NUMBER)
METADATA_COLUMNS = (
    *LINEAGE_COLUMNS,
    SILVER_PROCESSED_AT,
    GOLD_PROCESSED_AT,
    REJECTION_REASON,
    BATCH_ID,
)

# Sort key for the original line order of the source files, which Spark does not preserve.
SOURCE_ORDER = (SOURCE_FILE, ROW_NUMBER)
# Unique key of a source row. The row number comes first because it sorts faster than a file name.
ROW_KEY = (ROW_NUMBER, SOURCE_FILE)
# Orders the versions of a source row. Existing rows have no resend ID, so resends take precedence
# when timestamps are equal.
VERSION_ORDER = (INGESTED_AT, RESEND_ID)


def add_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a timestamp column (default: now) as a literal that is stable across retries and actions."""
    return df.withColumn(column, lit(timestamp or datetime.now(UTC)))


def with_source_order(df: DataFrame) -> DataFrame:
    """Add source file and row number columns from Parquet file metadata unless both exist."""
    if set(SOURCE_ORDER) <= set(df.columns):
        return df
    file_path = expr(percent_decode("_metadata.file_path"))
    row_index = col("_metadata.row_index")
    return df.withColumns({SOURCE_FILE: file_path, ROW_NUMBER: row_index + 1})


def add_ingestion_metadata(
    df: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and move the lineage columns after the data columns."""
    data_columns = [quoted(name) for name in df.columns if name not in LINEAGE_COLUMNS]
    return add_timestamp(df, INGESTED_AT, timestamp).select(
        *data_columns, *LINEAGE_COLUMNS
    )
