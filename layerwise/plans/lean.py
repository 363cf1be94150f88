"""Lean refresh for fixed-schema feeds. Skips the quarantine, quality checks and row ordering."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from layerwise.contract import Kind, TableContract
from layerwise.lineage import (
    GOLD_PROCESSED_AT,
    SILVER_PROCESSED_AT,
    add_timestamp,
    add_ingestion_metadata,
)
from layerwise.operators.columns import require_columns
from layerwise.operators.dedup import keep_any
from layerwise.operators.features import add_features
from layerwise.operators.profiles import summarise_wide
from layerwise.operators.rules import filter_valid
from layerwise.plans.layout import Layout, refresh_step
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.landing import open_landing, warn_of_hidden_files
from layerwise.sources.layers import StoredLayer, write_layer

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
_FIELD_TYPES = {
    Kind.INTEGER: IntegerType(),
    Kind.REAL: DoubleType(),
    Kind.UNCHANGED: StringType(),
}


@dataclass(frozen=True)
class LeanResult:
    """The stored Bronze, Silver and Gold layers, and a single-row Gold summary."""

    bronze: StoredLayer
    silver: StoredLayer
    gold: StoredLayer
    summary: DataFrame


def run_lean_refresh(
    spark: SparkSession, landing_path: str, layout: Layout, contract: TableContract
) -> LeanResult:
    """Overwrite Bronze, Silver and Gold in order, raising `RefreshError` on the first failure."""
    with refresh_step("bronze"):
        bronze = ingest_typed_bronze(spark, landing_path, layout.bronze, contract)
    with refresh_step("silver"):
        silver = write_layer(
            clean_records(bronze.rows, contract), layout.silver, "Silver"
        )
    with refresh_step("gold"):
        gold = write_layer(enrich_records(silver.rows, contract), layout.gold, "Gold")
        for row in gold.rows.take(PREVIEW_ROWS):
            log.info("Gold preview: %s", row)
    return LeanResult(bronze, silver, gold, summarise_wide(gold.rows, contract))


def declared_schema(contract: TableContract) -> StructType:
    """Build the read schema from the contract. Fields are nullable and matched by position."""
    return StructType(
        [StructField(field.name, _FIELD_TYPES[field.kind]) for field in contract.fields]
    )


def ingest_typed_bronze(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    contract: TableContract,
    *,
    at: datetime | None = None,
) -> StoredLayer:
    """Read the landing files using `declared_schema` and overwrite Bronze."""
    require_disjoint_paths(spark, inputs=[landing_path], outputs=[bronze_path])
    with open_landing(spark, landing_path) as landing:
        warn_of_hidden_files(spark, landing_path)
        typed_df = landing.read_by_position(declared_schema(contract))
        return write_layer(add_ingestion_metadata(typed_df, at), bronze_path, "Bronze")


def clean_records(
    typed_df: DataFrame, contract: TableContract, *, at: datetime | None = None
) -> DataFrame:
    """Drop invalid rows before the shuffle, then deduplicate, keeping an arbitrary row per record."""
    valid_df = filter_valid(require_columns(typed_df, contract.columns), contract.rules)
    return add_timestamp(keep_any(valid_df, contract.fields), SILVER_PROCESSED_AT, at)


def enrich_records(
    silver_df: DataFrame, contract: TableContract, *, at: datetime | None = None
) -> DataFrame:
    """Add surrogate keys and Gold features without a shuffle.

    Keys are unique within a single write, but are neither consecutive nor ordered.
    """
    record_id = (monotonically_increasing_id() + 1).alias(contract.id_column)
    with_ids_df = silver_df.select(*contract.columns, record_id)
    return add_timestamp(
        add_features(with_ids_df, contract.derived), GOLD_PROCESSED_AT, at
    )
