"""Gold layer: records with sequential ids and derived features, validated before publishing."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layerwise.contract import TableContract
from layerwise.lineage import (
    GOLD_PROCESSED_AT,
    SOURCE_FILE,
    SOURCE_ORDER,
    add_timestamp,
    with_source_order,
)
from layerwise.operators.columns import require_columns
from layerwise.operators.features import add_features
from layerwise.operators.gate import CheckResult, assert_publishable
from layerwise.operators.ordering import add_sequential_ids
from layerwise.operators.packing import KeyPacker
from layerwise.operators.profiles import summarise_long
from layerwise.sources.filesystem import require_disjoint_paths
from layerwise.sources.layers import StoredLayer, read_layer, write_layer, write_report
from layerwise.sources.scratch import cached


@dataclass(frozen=True)
class GoldResult:
    """The stored Gold layer and its summary report."""

    gold: StoredLayer
    summary: DataFrame


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    summary_path: str,
    contract: TableContract,
    *,
    at: datetime | None = None,
) -> GoldResult:
    """Rebuild Gold and its summary report from the stored Silver layer.

    A missing or empty Silver, a missing column or a failed quality check stops the job before any
    write. If Silver has no lineage columns, ids follow its stored order.
    """
    require_disjoint_paths(
        spark, inputs=[silver_path], outputs=[gold_path, summary_path]
    )
    silver = with_source_order(
        require_columns(read_layer(spark, silver_path), contract.columns)
    )
    with cached(derive_gold(silver, contract, at=at)) as candidates:
        gold, _ = publish_gold(candidates, gold_path, contract)
    return GoldResult(gold, write_summary(gold.rows, summary_path, contract))


def derive_gold(
    silver: DataFrame,
    contract: TableContract,
    *,
    after_id: int = 0,
    per_file: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Select the contract columns, assign ids in source order and add the derived features.

    With `per_file`, ids restart for each file, and the source file column is kept.
    """
    groups = [SOURCE_FILE] if per_file else []
    records = silver.select(*contract.columns, *SOURCE_ORDER)
    packer = KeyPacker(records, contract.fields)
    with_ids = add_sequential_ids(
        packer.pack(records),
        SOURCE_ORDER,
        contract.id_column,
        after=after_id,
        groups=groups,
    )
    gold = packer.unpack(with_ids).select(
        *groups, contract.id_column, *contract.columns
    )
    return add_timestamp(add_features(gold, contract.derived), GOLD_PROCESSED_AT, at)


def publish_gold(
    candidates: DataFrame, gold_path: str, contract: TableContract
) -> tuple[StoredLayer, list[CheckResult]]:
    """Overwrite Gold if the candidates pass every check; otherwise raise `QualityGateError`."""
    row_count, checks = assert_publishable(candidates, contract)
    return write_layer(candidates, gold_path, "Gold", row_count), checks


def write_summary(
    gold: DataFrame, summary_path: str, contract: TableContract
) -> DataFrame:
    """Overwrite the summary report, a CSV file of metrics, and return the written rows."""
    return write_report(summarise_long(gold, contract), summary_path)
