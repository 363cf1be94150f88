"""Silver layer: cast, deduplicate and validate records, quarantining invalid ones with reasons."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layerwise.contract import TableContract
from layerwise.functions.sql import count_true
from layerwise.lineage import (
    SILVER_PROCESSED_AT,
    SOURCE_ORDER,
    add_timestamp,
    with_source_order,
)
from layerwise.operators.coercion import coerce_numbers, fraction_errors
from layerwise.operators.columns import is_missing, normalise_names, require_columns
from layerwise.operators.dedup import COPY_COUNT, keep_first
from layerwise.operators.profiles import funnel_aggregates
from layerwise.operators.rules import (
    add_rejection_reasons,
    violates_any_rule,
    filter_rejected,
    filter_valid,
)
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.layers import StoredLayer, read_layer, write_layer
from layerwise.sources.scratch import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FunnelCounts:
    """Bronze row counts by outcome. Missing cells are counted before deduplication."""

    bronze_rows: int
    duplicate_rows: int
    valid_rows: int
    rejected_rows: int
    missing_cells: int


@dataclass(frozen=True)
class SilverResult:
    """The stored Silver and quarantine layers, and the job's funnel counts."""

    silver: StoredLayer
    quarantine: StoredLayer
    funnel: FunnelCounts


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    contract: TableContract,
    *,
    at: datetime | None = None,
) -> SilverResult:
    """Overwrite Silver and the quarantine from Bronze, using one scan and one shuffle.

    Values are cast before deduplication, so `50` and `50.0` are equal. Deduplication runs before
    validation, so an invalid record is quarantined only once. The job fails before any write if
    Bronze is missing or empty, a required column is missing, or an integer column contains a
    fractional value. If Bronze has no lineage columns, its stored row order is used.
    """
    require_disjoint_paths(
        spark, inputs=[bronze_path], outputs=[silver_path, quarantine_path]
    )
    bronze_df = conform_bronze(read_layer(spark, bronze_path), contract)
    typed_df = coerce_numbers(bronze_df, contract, fail_on_fractions=True)
    with cached(
        keep_first(typed_df, contract.fields, SOURCE_ORDER, with_copies=True)
    ) as deduped_df:
        with fraction_errors():
            funnel = _count_funnel(deduped_df, contract)
        log.info("Silver: %s", funnel)
        records_df = deduped_df.drop(COPY_COUNT)
        valid_df = add_timestamp(
            filter_valid(records_df, contract.rules), SILVER_PROCESSED_AT, at
        )
        rejected_df = filter_rejected(records_df, contract.rules)
        silver = write_layer(valid_df, silver_path, "Silver", funnel.valid_rows)
        quarantine = write_layer(
            rejected_df, quarantine_path, "Quarantine", funnel.rejected_rows
        )
    return SilverResult(silver, quarantine, funnel)


def build_quarantine(
    spark: SparkSession, bronze_path: str, quarantine_path: str, contract: TableContract
) -> StoredLayer:
    """Overwrite only the quarantine. Fractional values in integer columns count as missing."""
    require_disjoint_paths(spark, inputs=[bronze_path], outputs=[quarantine_path])
    bronze_df = conform_bronze(
        read_layer(spark, bronze_path, allow_empty=True), contract
    )
    return write_layer(
        get_rejected_records(bronze_df, contract), quarantine_path, "Quarantine"
    )


def get_rejected_records(bronze_df: DataFrame, contract: TableContract) -> DataFrame:
    """Return the first occurrence of each invalid record, with its rejection reasons.

    Valid rows are filtered out before deduplication, so they are never shuffled.
    """
    typed_df = coerce_numbers(bronze_df, contract)
    invalid_df = typed_df.filter(violates_any_rule(typed_df, contract.rules))
    return add_rejection_reasons(
        keep_first(invalid_df, contract.fields, SOURCE_ORDER), contract.rules
    )


def conform_bronze(bronze_df: DataFrame, contract: TableContract) -> DataFrame:
    """Normalise column names, check required columns and ensure the source order columns exist."""
    return with_source_order(
        require_columns(normalise_names(bronze_df), contract.columns)
    )


def _count_funnel(deduped_df: DataFrame, contract: TableContract) -> FunnelCounts:
    missing_count_expr = count_true(
        is_missing(deduped_df, name) for name in contract.columns
    )
    counts_df = deduped_df.selectExpr(
        *funnel_aggregates(deduped_df, contract),
        f"coalesce(sum({COPY_COUNT} * {missing_count_expr}), 0) AS missing_cells",
    )
    return FunnelCounts(**counts_df.first().asDict())
